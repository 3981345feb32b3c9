"""Accept or reject web pages by their URL.

Rules for hosts and paths come first. The URLs that they judge are examples of
what is wanted and what is not, and two Markov models over characters learn from
them. Each predicts the next character from up to ``ORDER`` characters before it,
smoothed by the prediction from one character less, down to a uniform guess. A URL
without a rule is judged by the difference of its two log-likelihoods per character,
against a limit calibrated on examples that the models haven't seen.

Counts cover all examples and are kept in a table of fixed size, in which an
n-gram has the slot that its hash names, so the models can be sent to all tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tallykit.llm.common import pick

ORDER = 4
BITS = 21  # the table has 2**21 slots, 16 MB for both models
_START, _END = b"\xff", b"\xfe"  # bytes that UTF-8 never uses


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in small letters, and path of a URL; both are empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of a short list of rules, written ``host/path``, that fits the host or a parent of it and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngrams(urls: pa.Array, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the n-grams that end at each character of the URLs: a row for each length from 0 to ``order`` + 1.

    Also returns which URL each column belongs to, and which columns stand for
    the start of a URL; n-grams that end there are contexts of its first character.
    """
    texts = [text.as_py() for text in pc.fill_null(urls, "").cast(pa.binary())]
    data = np.frombuffer(b"".join(_START * order + text + _END for text in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(text) + order + 1 for text in texts], np.int64)
    within = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    value, slots = np.zeros(len(data), np.uint64), [np.zeros(len(data), np.int64)]
    for length in range(1, order + 2):
        earlier = np.roll(data, length - 1)
        value = (value ^ (earlier + np.uint64(257 * length))) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
        slots.append(1 + ((value * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)).astype(np.int64))
    kept = within >= order - 1
    return np.array(slots)[:, kept], np.repeat(np.arange(len(texts)), sizes)[kept], within[kept] == order - 1


@dataclass
class UrlModel:
    """Counts of n-grams in accepted and in rejected URLs by slot, and the limit from which on a URL is accepted."""

    counts: np.ndarray
    limit: float = -np.inf
    order: int = ORDER
    bits: int = BITS

    def scores(self, urls: pa.Array) -> np.ndarray:
        """Log-likelihood as an accepted URL less that as a rejected one, per character."""
        slots, owner, first = ngrams(urls, self.order, self.bits)
        if not len(owner):
            return np.empty(0)
        ratio = np.zeros(len(owner) - first.sum())
        for side, sign in enumerate((1, -1)):
            seen = self.counts[side][slots].astype(np.float64)
            chance = np.full(len(ratio), 1 / 256)
            for length in range(self.order + 1):
                # The context is the n-gram that ended one character earlier.
                before, here = seen[length, :-1][~first[1:]], seen[length + 1, ~first]
                chance = (np.minimum(here, before) + chance) / (before + 1)
            ratio += sign * np.log(chance)
        sizes = np.bincount(owner) - 1
        return np.bincount(owner[~first], ratio, len(sizes)) / sizes


def _for_calibration(url: Column) -> Column:
    """A quarter of all URLs, the same ones each time."""
    return F.pmod(F.xxhash64(url), F.lit(4)) == 0


def fit(examples: DataFrame, order: int = ORDER, bits: int = BITS) -> UrlModel | None:
    """Learn from (url, accepted); None unless there are examples of both kinds.

    Three quarters of the URLs are counted. The limit is the one that does
    best on the other quarter, where both kinds weigh the same. At most 2**bits
    slots and some hundred steps of the score come to the driver.
    """
    spark = examples.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, owner, first = ngrams(batch.column(0), order, bits)
            used = np.ones(slots.shape, bool)
            used[[0, -1]] = ~first  # nothing is predicted at the start
            accepted = batch.column(1).to_numpy(zero_copy_only=False)[owner]
            keys, often = np.unique((slots * 2 + accepted)[used], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(often)], names=["key", "often"])

    learned = examples.filter(~_for_calibration(F.col("url"))).mapInArrow(count, "key long, often long")
    found = learned.groupBy("key").agg(F.sum("often").alias("often")).toPandas()
    counts = np.zeros((2, (1 << bits) + 1), np.float32)
    keys = found["key"].to_numpy(np.int64)
    counts[1 - keys % 2, keys // 2] = found["often"]
    if not counts[:, 0].all():
        return None
    model = UrlModel(counts, order=order, bits=bits)
    steps = scored(examples.filter(_for_calibration(F.col("url"))), model, spark).groupBy(
        F.round("score", 2).alias("score")).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).toPandas()
    steps = steps.sort_values("score")
    good, bad = steps["good"].to_numpy(float), steps["bad"].to_numpy(float)
    if not good.sum() or not bad.sum():
        return UrlModel(counts, 0.0, order, bits)
    # With the limit below step i, the good from i on and the bad before it are judged right.
    right = (good.sum() - np.cumsum(good) + good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()
    best = np.flatnonzero(right == right.max())
    return UrlModel(counts, float(steps["score"].iloc[best[len(best) // 2]]) - 0.005, order, bits)


def scored(urls: DataFrame, model: UrlModel, spark) -> DataFrame:
    """Adds ``score`` to rows with a column ``url``."""
    sent = spark.sparkContext.broadcast(model)
    at = urls.columns.index("url")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.scores(batch.column(at)))],
                                             names=[*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(score, f"{fields}, score double")


def judged_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: id, host, path, rule, verdict (``allow`` or ``block``) and the models' score.

    ``allow`` and ``block`` are short lists of rules such as ``example.com/en/``,
    which hold for the host and its subdomains where the path starts with the
    rule's; the longest wins. Null URLs count as empty ones and repeated rows are
    judged each. If the rules leave no examples of both kinds, all URLs without
    a rule are allowed.
    """
    source = pick(pages, id=id_col, url=url_col)
    host, path = url_parts(F.col("url"))
    ruled = source.select("id", "url", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    examples = ruled.filter(F.col("rule").isNotNull()).select("url", F.col("rule").isin(list(allow)).alias("accepted"))
    model = fit(examples)
    if model:
        judged = scored(ruled, model, pages.sparkSession)
        learned = F.when(F.col("score") >= model.limit, "allow").otherwise("block")
    else:
        judged, learned = ruled.withColumn("score", F.lit(None).cast("double")), F.lit("allow")
    verdict = F.when(F.col("rule").isNull(), learned).when(F.col("rule").isin(list(allow)), "allow").otherwise("block")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
