"""The corpus operators applied to the corpus tables.

Each job takes a session and a folder of Parquet tables, runs its operator over
the whole table and returns one row per document, page or match, with hashes in
place of long results so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallykit.llm import (alignment, byte_bpe, exact_dedup, language, near_dedup, packing, personal_data, secrets, token_counts,
                          top_k, url_filter, warc, whitening)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _span_list(spans) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(kinds: tuple[str, ...], base) -> list[Column]:
    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [number(kind) for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; each document stands for a repository of the owner named by its source.

    Beside the counts come a hash of the spans that patterns find, all spans,
    and how many values look live, as only one owner has them.
    """
    found = secrets.secrets(_documents(spark, folder), repository_col="doc_id", owner_col="source")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *_counts(("assign", "access", "hex"), base), F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list("spans").alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a hash of what patterns find, and all spans."""
    found = personal_data.personal_data(_documents(spark, folder))
    base = F.filter("spans", lambda s: s["pattern"])
    return found.select("doc_id", *_counts(personal_data.KINDS, base), F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    return language.languages(_documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.token_counts(_documents(spark, folder), limit=4096)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed_documents(_documents(spark, folder), capacity=2048)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document's token ids and of the bytes decoded from them."""
    encoded = byte_bpe.encode(_documents(spark, folder), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, folder), percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the WARC archives it was written to."""
    return warc.archived_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, for every twentieth id."""
    return top_k.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 20 == 0, k=20)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every web page by its URL: rules for some sites, learned judgement for all others."""
    return url_filter.judged_urls(spark.read.parquet(f"{folder}/pages.parquet"), allow=["com/", "www.example.com/en/"],
                                  block=["example.com/en/", "net/es/", "net/fr/"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, each scaled to variance 1."""
    return whitening.whitened(spark.read.parquet(f"{folder}/embeddings.parquet"), components=4)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.aligned_tokens(_documents(spark, folder))
