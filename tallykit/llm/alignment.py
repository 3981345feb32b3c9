"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes. Where tokens of both end at the same byte,
the text is cut into groups, and tokens that share bytes are linked. How often an
id of one is linked with an id of the other over all texts tells how well the two
vocabularies translate into each other.

Texts are shuffled in full, so that each distinct one is tokenized and aligned once.
Its links count as often as the text occurs, and its measures are joined to all
documents that hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallykit.llm.common import pick, tokenizer_file
from tallykit.llm.packing import id_encoder
from tallykit.session import new_run_dir


class Aligner:
    """Tokenizes texts both ways and finds their groups and links. A link is a * size of B's vocabulary + b."""

    def __init__(self, left: bytes, right: bytes):
        from sentencepiece import SentencePieceProcessor

        self.left, self.right = id_encoder(left), SentencePieceProcessor(model_proto=right)
        self.vocabulary = self.right.get_piece_size()
        self.right_bytes = [bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(map(self.right.id_to_piece, range(self.vocabulary)))]
        encoding = self.left.encoding
        self.left_size = np.zeros(encoding.n_vocab, np.int64)
        for token in encoding.token_byte_values():
            self.left_size[encoding.encode_single_token(token)] = len(token)
        self.right_size = np.array(list(map(len, self.right_bytes)))
        most = max(encoding.n_vocab, self.vocabulary)
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers for a text with a space before it; none if B changes its bytes. A never does."""
        b = self.right.encode(text, num_threads=1) if text else []
        same = b"".join(map(self.right_bytes.__getitem__, b)) == b" " + text.encode()
        return (self.left.ordinary(" " + text), b) if same else ([], [])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For some texts: (n_a, n_b, n_groups) as rows, hashes of the groups in writing, and links in order."""
        found = [self.tokens(text) for text in texts]
        sizes = np.array([(len(a), len(b)) for a, b in found])
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in zip(*found))
        # All texts stand in one row of bytes, where the tokens of both sides end together after each text.
        a_ends, b_ends = np.cumsum(self.left_size[a]), np.cumsum(self.right_size[b])
        ends = np.union1d(a_ends, b_ends)  # one link ends at each of these
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = a[in_a] * self.vocabulary + b[in_b]
        shared = (a_ends[in_a] == ends) & (b_ends[in_b] == ends)
        a_past, b_past = in_a[shared] + 1, in_b[shared] + 1  # tokens of each side up to the end of each group
        b_before = np.concatenate([[0], b_past])[:-1]
        # In writing, each group has its tokens of A, then those of B.
        codes, most = np.empty(len(a) + len(b), np.int64), len(self.written) // 3
        codes[np.arange(len(a)) + np.repeat(b_before, np.diff(a_past, prepend=0))] = a
        codes[np.arange(len(b)) + np.repeat(a_past, np.diff(b_past, prepend=0))] = b
        codes[a_past + b_before - 1] += most
        codes[a_past + b_past - 1] += 2 * most

        past = np.cumsum(sizes, axis=0)
        groups = np.diff(np.searchsorted(a_past, past[:, 0], "right"), prepend=0)
        hashes = ["" if start == end else hashlib.sha256("".join(map(self.written.__getitem__, codes[start:end].tolist()))[:-1].encode()).hexdigest()
                  for start, end in zip([0, *past.sum(axis=1)], past.sum(axis=1))]
        cuts = np.cumsum(sizes.sum(axis=1) - groups)
        return np.column_stack([sizes, groups]), hashes, np.split(links, cuts[:-1])


@cache
def aligner(left: bytes, right: bytes) -> Aligner:
    """The aligner for two vocabulary files, kept for all tasks of a Python worker."""
    return Aligner(left, right)


def aligned_texts(texts: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """Rows (key, copies, text) with n_a, n_b, n_groups, groups_sha256 and links (packed 64-bit numbers) in place of the text."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(left, right)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                numbers, hashes, links = tool(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, numbers.T), pa.array(hashes), pa.array([l.tobytes() for l in links], pa.binary())],
                    names=["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return texts.select("key", "copies", "text").mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def _links(batch: pa.RecordBatch, rows: int = 500) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The first column of a few rows at a time, all links of the second, and how many of these each row has."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        data = part.column(1).to_pylist()
        yield part.column(0), np.frombuffer(b"".join(data), np.int64), np.array([len(d) // 8 for d in data])


def link_counts(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """How many links over all documents join each pair of ids: link, often, best (whether no other link of B's id has more)."""
    def total(table: pa.Table) -> pa.Table:
        return table.group_by("link").aggregate([("often", "sum")]).select(["link", "often_sum"]).rename_columns(["link", "often"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [total(pa.table({"link": links, "often": np.repeat(copies.to_numpy(), sizes)})) for copies, links, sizes in _links(batch)]
            if parts:
                yield from total(pa.concat_tables(parts)).to_batches()

    counts = aligned.select("copies", "links").mapInArrow(count, "link long, often long").groupBy("link").agg(F.sum("often").alias("often"))
    most = counts.groupBy((F.col("link") % vocabulary).alias("b")).agg(F.max("often").alias("most"))
    return counts.join(most, F.col("link") % vocabulary == F.col("b")).select("link", "often", (F.col("often") == F.col("most")).alias("best"))


def link_measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Sums over the links of each text that stand in ``counts``, which is sent to all tasks: key, n_best, count_sum."""
    table = counts.sort("link").toPandas()
    # A last entry that no link has lets every search end within the table.
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(
        np.append(table[name].to_numpy(np.int64), last) for name, last in (("link", np.iinfo(np.int64).max), ("best", 0), ("often", 0))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *values = sent.value
        for batch in batches:
            for key, links, sizes in _links(batch):
                place = np.searchsorted(known, links)
                place[known[place] != links] = len(known) - 1
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(value[place])]) for value in values]
                yield pa.RecordBatch.from_arrays([key, *[pa.array(s[ends] - s[ends - sizes]) for s in sums]], names=["key", "n_best", "count_sum"])

    return aligned.select("key", "links").mapInArrow(measure, "key binary, n_best long, count_sum long")


def aligned_tokens(docs: DataFrame, left: bytes | None = None, right: bytes | None = None, id_col: str = "doc_id",
                   text_col: str = "text", links_at_once: int = 2_000_000) -> DataFrame:
    """Token alignment of every document: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    A is a byte-level tokenizer (JSON) that reads a space and the text, B a
    sentencepiece model that puts the space there itself. A link's count is how
    many links over all documents join its two ids. ``n_best`` counts the
    document's links whose count is the highest of their B id, ties included, and
    ``count_sum`` adds up the counts of its links. ``groups_sha256`` hashes the
    groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a tokenizer changes, have zeros and an
    empty hash. Repeated rows come out each. Counts are sent to the tasks
    ``links_at_once`` at a time, with one pass over the stored links for each
    such part, so any number of distinct links works in bounded memory.
    """
    spark = docs.sparkSession
    left, right = left or tokenizer_file("byte_bpe_50k.json"), right or tokenizer_file("piece_bpe_32k.model")
    source = pick(docs, id=id_col, text=text_col)
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = source.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    folder = new_run_dir(spark, "alignment")
    stored = aligned_texts(texts, left, right)
    # Links repeat a lot, so they are stored with the stronger compression.
    stored.write.option("compression", "zstd").parquet(f"{folder}/texts")
    aligned = spark.read.schema(stored.schema).parquet(f"{folder}/texts")
    counts = link_counts(aligned, aligner(left, right).vocabulary)
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{folder}/counts")

    parts = -(-counts.count() // links_at_once) or 1
    for part in range(parts):
        link_measures(aligned, counts.filter(F.pmod(F.xxhash64("link"), F.lit(parts)) == part)).write.mode("append").parquet(f"{folder}/sums")
    sums = spark.read.schema("key binary, n_best long, count_sum long").parquet(f"{folder}/sums")
    measures = aligned.drop("links").join(sums.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "key")

    # A text that a thousandth of all documents hold is spread over several keys; there are a thousand such texts at most.
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    often = measures.filter(F.col("copies") * 1000 > total)
    spread = F.when(F.col("copies") * 1000 > total, F.sequence(F.lit(0), F.lit(63))).otherwise(F.array(F.lit(0)))
    by_key = measures.withColumn("part", F.explode(spread))
    keyed = source.select("id", key).join(F.broadcast(often.select("key", F.lit(True).alias("often"))), "key", "left").withColumn(
        "part", F.when(F.col("often"), F.pmod(F.hash("id"), F.lit(64))).otherwise(0))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return keyed.join(by_key.withColumn("n_links", F.col("n_a") + F.col("n_b") - F.col("n_groups")), ["key", "part"], "left").select(
        F.col("id").alias(id_col), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
