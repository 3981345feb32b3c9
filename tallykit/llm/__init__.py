"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the corpus tables, and nothing else in the library
depends on this subpackage.
"""
