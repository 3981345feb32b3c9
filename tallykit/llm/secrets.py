"""Find credentials in texts, and tell live-looking ones from examples by who has them.

Patterns give candidates. Besides assignments and key formats these are any
random-looking strings, which alone would be too many. Every candidate's hash is
counted over the corpus by repository and owner: a value that many owners share is
a copied example, one that stays with its owner looks live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallykit.llm.common import pick, store, strings

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")


def looks_random(value: str) -> bool:
    """Digits among capital and small letters, in many turns."""
    turns = sum(a.isdigit() != b.isdigit() or a.isupper() != b.isupper() for a, b in zip(value, value[1:]))
    return any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value) and 3 * turns >= len(value)


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind as its place in KINDS, end, value), in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    for m in _RANDOM.finditer(text):
        if looks_random(m[0]) and not any(start < m.end() and m.start() < end for start, end in known):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def find_candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per document with its candidates (kind, start, end, hash)."""
    source = pick(docs, id=id_col, repository=repository_col, owner=owner_col, text=text_col)
    kinds = {c: source.schema[c].dataType.simpleString() for c in ("id", "repository", "owner")}
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end, "hash": xxhash.xxh3_64_intdigest(value) - 2**63}
                      for start, kind, end, value in candidates(text)] for text in strings(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(span))],
                                             names=["id", "repository", "owner", "found"])

    return source.mapInArrow(find, f"id {kinds['id']}, repository {kinds['repository']}, owner {kinds['owner']}, "
                                   "found array<struct<kind:int,start:long,end:long,hash:long>>")


def ownership(spans: DataFrame) -> DataFrame:
    """How many repositories and owners have each value: hash, repositories, owners."""
    return (spans.select("hash", "owner", "repository").distinct()
            .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
            owner_col: str = "source", shared_by: int = 2) -> DataFrame:
    """Secrets in every text: id and spans (kind, start, end, repositories, owners, live), by start.

    A value is live-looking if fewer than ``shared_by`` owners have it. Strings
    that only look random are kept if they are live-looking; all other kinds
    always are. Positions count code points. Null texts have no secrets, an
    unknown owner counts as one owner, and repeated rows get a row each.
    """
    rows = store(find_candidates(docs, id_col, text_col, repository_col, owner_col)
                 .withColumn("row", F.monotonically_increasing_id()), "candidates")
    spans = rows.select("row", "repository", "owner", F.inline("found"))
    judged = spans.join(ownership(spans), "hash").withColumn("live", F.col("owners") < shared_by)
    kept = judged.filter((F.col("kind") < 3) | F.col("live")).groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("spans"))  # of one text
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("spans", lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                    s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["live"].alias("live")))
    return rows.select("row", F.col("id").alias(id_col)).join(kept, "row", "left").select(
        id_col, F.coalesce(named, F.array().cast("array<struct<kind:string,start:long,end:long,repositories:long,owners:long,live:boolean>>")).alias("spans"))
