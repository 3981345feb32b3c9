"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallykit.session import new_run_dir


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Select columns by exact name under new names.

    Other columns may clash with the chosen ones, even in everything but
    case; they are told apart by position.
    """
    names = df.columns
    placed = df.toDF(*[f"c{i}" for i in range(len(names))])
    return placed.select(*[F.col(f"c{names.index(source)}").alias(name) for name, source in columns.items()])


def store(df: DataFrame, job: str) -> DataFrame:
    """Write rows to the session's shared folder and read them back.

    Cuts the lineage so that a lost executor costs no earlier work, and fixes
    generated row numbers. Reading uses the known schema, so empty tables work.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, by default from the folder TOKENIZER_DIR names.

    Read once where the job starts and sent along with the tasks (a few MB at
    most), so executors need no copy of the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def strings(column: pa.Array) -> Iterator[str]:
    """Values of a text column one at a time, null as empty."""
    for value in column:
        yield value.as_py() or ""
