"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function gives every shingle a number, and a document's sketch is its
smallest numbers. Inverted lists hold the documents in which the same two numbers
stand next to each other near the bottom. At a similarity of 0.8 two documents
share no list with a chance below one in a million, and small sets always share
one; a passage that many documents quote seldom fills both places, so it makes no
long lists of unrelated documents.

Shingles that stand in no other set bound the similarity a set can reach. Sets that
can't reach the threshold in a list leave it, such as those that only quote a common
passage, and copies with too many changes of their own.

Sets that meet are compared with each other: union sketches estimate every similarity,
and pairs that may reach the threshold are checked on the full sets unless links
already join them. Lists are cut into blocks of bounded size. At first each set meets
only its own block and the first block of its longest list, which joins most of a
family of copies. After that only the lists that still hold several components matter,
and in those the members of the largest component need not meet each other again. So
work grows in proportion to the size of a family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallykit.llm.common import pick, store
from tallykit.llm.segments import Recent

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


class WordHashes(Recent):
    """64-bit hash of each word."""

    def compute(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes, seen: WordHashes, step: int = 1 << 20) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case; long texts are split a stretch at a time."""
    found, at = [], 0
    while at < len(text):
        end = at + step
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words = text[at:end].lower().split()
        found.append(np.fromiter(map(seen.__getitem__, words), np.uint64, len(words)))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes, seen: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct 63-bit hashes of all runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text, seen)
    if not len(words):
        return np.empty(0, np.int64)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _ODD[0] + words[i:len(words) - width + 1 + i])
    return np.unique((total >> np.uint64(1)).view(np.int64))


def list_keys(values: np.ndarray, keys: int) -> np.ndarray:
    """A key for each two neighbouring numbers at the bottom of a sketch."""
    low = values[:keys + 1].view(np.uint64)
    return mix(low[:-1] * _ODD[4] + low[1:] * _ODD[5]).view(np.int64)


def set_id(values: np.ndarray) -> int:
    value = xxhash.xxh3_64_intdigest(values.tobytes())
    return value - 2**64 if value >= 2**63 else value


@cache
def seen_words() -> WordHashes:
    """Word hashes kept for all tasks of a Python worker."""
    return WordHashes(150_000)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], pa.int64()))


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, keys: int = 24) -> DataFrame:
    """One row per document: id, n_shingles, set (names the shingle set) and the keys of its inverted lists."""
    source = pick(docs, id=id_col, text=text_col)
    id_type = source.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, lists = [], [], []
            for text in pc.fill_null(batch.column(1), "").cast(pa.binary()):
                values = shingle_set(text.as_py(), seen_words(), width)
                sizes.append(len(values))
                names.append(set_id(values))
                lists.append(list_keys(values, keys))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), _lists(lists)],
                                             names=["id", "n_shingles", "set", "keys"])

    return source.mapInArrow(sketch, f"id {id_type}, n_shingles long, `set` long, keys array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (id, set): set, values."""
    texts = pick(docs, id=id_col, text=text_col).alias("d").join(
        wanted.alias("w"), F.expr("d.id <=> w.id")).select("set", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, lists = [], []
            for name, text in zip(*batch.columns):
                values = shingle_set((text.as_py() or "").encode(), seen_words(), width)
                if set_id(values) == name.as_py():  # an id may stand on several texts
                    names.append(name.as_py())
                    lists.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), _lists(lists)], names=["set", "values"])

    return texts.mapInArrow(sets, "`set` long, values array<long>")


def joined(sets: list[np.ndarray], percent: int, sketch: int = 256) -> np.ndarray:
    """For each set the first one that links of at least ``percent`` Jaccard similarity connect it with."""
    count = len(sets)
    size = np.array([len(s) for s in sets])
    low = [s[:sketch] for s in sets]
    owner = np.repeat(np.arange(count), [len(s) for s in low])
    _, column, often = np.unique(np.concatenate(low), return_inverse=True, return_counts=True)
    common = often[column] > 1  # numbers that one sketch alone has can't overlap
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    overlap = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((count, 4096), np.float32)
        has[owner[here], column[here] - start] = 1
        overlap += has @ has.T
    # A sketch knows all of its set up to its largest number, or the whole set if that is small.
    known = np.array([s[-1] if len(s) < n else np.iinfo(np.int64).max for s, n in zip(low, size)])
    within = np.array([np.searchsorted(s, known, "right") for s in low])
    union = within + within.T - overlap
    full = (size <= sketch)[:, None] & (size <= sketch)[None, :]
    limit = percent / 100
    slack = np.where(full, 1e-6, 6 * np.sqrt(limit * (1 - limit) / np.maximum(union, 1)))
    estimate = overlap / np.maximum(union, 1)
    maybe = np.triu(estimate >= limit - slack, 1) & (100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size))
    left, right = np.nonzero(maybe)
    order = np.argsort(-estimate[left, right], kind="stable")
    root = list(range(count))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in zip(left[order].tolist(), right[order].tolist()):
        ra, rb = find(a), find(b)
        if ra != rb:
            both = overlap[a, b] if full[a, b] else len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= percent * (size[a] + size[b] - both):
                root[max(ra, rb)] = min(ra, rb)
    return np.array([find(i) for i in range(count)])


def may_link(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of ``lists`` (set, n_shingles, key) whose set may have a link there, with the length and total shingles of what is left of the list.

    Two sets have at most those shingles in common that either shares with any
    set, and the other set of a link is no smaller than the smallest in the list.
    """
    alone = (sets.select("set", F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("n"), F.first("set").alias("set"))
             .filter("n = 1").groupBy("set").agg(F.count("*").alias("alone")))
    common = lists.select("set", "n_shingles", "key").join(alone, "set", "left").withColumn("common", F.expr("n_shingles - coalesce(alone, 0)"))
    in_list = Window.partitionBy("key")
    return (common.filter(f"100 * common >= {percent} * n_shingles")
            .withColumn("least", F.min("n_shingles").over(in_list)).filter(f"{100 + percent} * common >= {percent} * (n_shingles + least)")
            .select("set", "n_shingles", "key", F.count("*").over(in_list).alias("length"), F.sum("n_shingles").over(in_list).alias("total"))
            .filter("length > 1"))


def _blocks(count: Column, shingles: Column, block: int, block_shingles: int) -> Column:
    """Into how many blocks to cut so many sets with so many shingles."""
    return F.greatest(F.lit(1), F.ceil(F.greatest(count / block, F.least(count, shingles / block_shingles)))).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set"), blocks).cast("int")


def first_meetings(lists: DataFrame, block: int, block_shingles: int) -> DataFrame:
    """Groups (key, i, j) in which each set meets its own block and the first block of its longest list."""
    home = lists.groupBy("set").agg(F.max_by(F.struct("key", "length", "total"), F.struct("length", "key")).alias("home")).select("set", "home.*")
    blocks = _blocks(F.col("length"), F.col("total"), block, block_shingles)
    met = F.when(_block_of(blocks) == 0, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_block_of(blocks)))
    return home.select("set", "key", F.lit(0).alias("i"), F.explode(met).alias("j"))


def open_meetings(lists: DataFrame, found: DataFrame, block: int, block_shingles: int) -> DataFrame:
    """Groups (key, i, j) in which all sets of a list meet those outside its largest component (node, root)."""
    rooted = lists.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    sizes = rooted.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "shingles", "root")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
    open_ = main.filter("n > main.n").select(
        "key", F.col("main.root").alias("main"), _blocks(F.col("n"), F.col("shingles"), block, block_shingles).alias("blocks"),
        _blocks(F.expr("n - main.n"), F.expr("shingles - main.shingles"), block, block_shingles).alias("others"))
    own, other = _block_of(F.col("blocks")), _block_of(F.col("others"))
    as_any = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda i: F.struct(i.alias("i"), own.alias("j")))
    as_other = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(other.alias("i"), j.alias("j")))
    met = F.when(F.col("root") == F.col("main"), as_any).otherwise(F.array_union(as_any, as_other))
    return rooted.join(open_, "key").select("set", "key", F.explode(met).alias("at")).select("set", "key", "at.i", "at.j")


def links(docs: DataFrame, sketched: DataFrame, percent: int = 85, block: int = 400, id_col: str = "doc_id",
          text_col: str = "text", width: int = 5, block_shingles: int = 8_000_000) -> DataFrame:
    """Links (a, b) between distinct shingle sets that join all sets of at least ``percent`` similarity.

    Sets are compared in blocks of about ``block`` sets and ``block_shingles`` shingles at most.
    """
    distinct = sketched.filter("n_shingles > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("keys").alias("keys"),
                                                                     F.first("n_shingles").alias("n_shingles"))
    postings = distinct.select("set", "id", "n_shingles", F.explode("keys").alias("key"))
    shared = store(postings.withColumn("length", F.count("*").over(Window.partitionBy("key"))).filter("length > 1"), "lists")
    sets = store(full_sets(docs, shared.groupBy("set").agg(F.first("id").alias("id")), id_col, text_col, width), "sets")
    lists = store(may_link(shared, sets, percent), "lists")

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("set").to_numpy()
        first = joined([v.values.to_numpy() for v in table.column("values")], percent)
        moved = np.nonzero(first != np.arange(len(first)))[0]
        return pa.table({"a": pa.array(names[first[moved]], pa.int64()), "b": pa.array(names[moved], pa.int64())})

    def compared(met: DataFrame) -> DataFrame:
        return met.join(sets, "set").groupBy("key", "i", "j").applyInArrow(compare, "a long, b long").filter("a != b").distinct()

    found = components(compared(first_meetings(lists, block, block_shingles)))
    rest = compared(open_meetings(lists, found, block, block_shingles))
    return rest.unionByName(found.select(F.col("root").alias("a"), F.col("node").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b): node, root (the smallest node of its component).

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest node near it, until the edges no longer change. They are
    written to shared storage after each pass.
    """
    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        near = pairs.join(least, "a").withColumn("low", F.least("a", "low"))
        if larger:
            moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        return moved.filter("a != b").distinct()

    now, mark = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "components"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = store(hang(hang(both, larger=True), larger=False), "components")
        before, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` Jaccard similarity.

    Returns one row per document: id, n_shingles, component_id (the smallest id
    that links reach) and kept (whether that is its own). Documents without
    words, null texts included, are linked with nothing. Rows that repeat id and
    text get the same answer; null ids are passed over as names of a component
    unless it has no other.
    """
    sketched = store(sketches(docs, id_col, text_col, width), "sketches")
    found = components(links(docs, sketched, percent, id_col=id_col, text_col=text_col, width=width))
    named = (sketched.filter("n_shingles > 0").groupBy("set").agg(F.min("id").alias("low"))
             .join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set")))
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    by_set = named.join(lowest, "root").select("set", "component_id")
    linked = sketched.join(by_set, "set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return linked.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))
