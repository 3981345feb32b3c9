"""Recognise the language of a text by its letter n-grams.

A Bloom filter per language holds the n-grams typical of it. The filters share
their hash functions and lie bit-sliced in one table: a slot has one bit for each
language, in words of 64, so ``and``-ing an n-gram's slots gives all languages that have it.
Counts of these bits over a text, less the hits expected from chance, decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tallykit.llm.common import pick

UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def grams(text: str, sizes: tuple[int, ...] = (3, 4), step: int = 1 << 16):
    """Hashes of the letter n-grams of a text in small letters, a stretch at a time; a word's edges count as a letter."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    for at in range(0, len(text), step):
        part = text[max(0, at - max(sizes) + 1) if at else 0:at + step].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
        letter = _LETTERS[0][codes]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        for size in sizes:
            count = len(codes) - size + 1
            if count > 0:
                value = np.full(count, size, np.uint64)
                for i in range(size):
                    value = value * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + count]
                value = value[letter[1:1 + count]]  # the second place has a letter
                yield value ^ (value >> np.uint64(29))


def slots(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two slots in a table of 2**bits for each n-gram."""
    return [(values * np.uint64(odd)) >> np.uint64(64 - bits) for odd in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def bit(language: int) -> np.uint64:
    """The bit of a language within its word."""
    return np.uint64(1) << np.uint64(language % 64)


@dataclass
class LanguageModel:
    """Bit-sliced filters: bit i % 64 of ``table[i // 64, slot]`` is set for language i."""

    languages: list[str]
    table: np.ndarray
    bits: int

    def __post_init__(self) -> None:
        self.chance = np.array([np.mean((self.table[i // 64] & bit(i)) != 0) ** 2 for i in range(len(self.languages))])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all hits; 0 if no n-gram is known."""
        total, hits, places = 0, np.zeros(len(self.languages)), np.arange(64, dtype=np.uint64)
        for values in grams(text or ""):
            first, second = slots(values, self.bits)
            for word, slot in enumerate(self.table):
                found, often = np.unique(slot[first] & slot[second], return_counts=True)
                own = hits[64 * word:64 * word + 64]
                own += (((found[:, None] >> places[:len(own)]) & np.uint64(1)) * often[:, None].astype(np.uint64)).sum(axis=0)
            total += len(values)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        true = np.maximum(0, (hits - total * self.chance) / (1 - self.chance))
        best = int(true.argmax())
        return self.languages[best], float(true[best] / max(true.sum(), 1))


def train(examples: pd.DataFrame, bits: int = 20, typical: float = 0.3) -> LanguageModel:
    """Model from texts with their ``lang``.

    An n-gram belongs to each language in which it is at least ``typical``
    times as frequent as in the language that uses it most.
    """
    languages = sorted(examples["lang"].unique())
    rates: list[pd.Series] = []
    for language in languages:
        values = [v for text in examples.loc[examples["lang"] == language, "text"] for v in grams(text)]
        found, often = np.unique(np.concatenate(values) if values else np.empty(0, np.uint64), return_counts=True)
        again = often > 2
        rates.append(pd.Series(often[again] / max(1, often.sum()), index=found[again]))
    table = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64)
    if languages:
        rate = pd.concat(rates, axis=1).fillna(0)
        most = rate.max(axis=1)
        for i, column in enumerate(rate):
            own = rate.index[(rate.iloc[:, i] >= typical * most)].to_numpy(np.uint64)
            for slot in slots(own, bits):
                table[i // 64, slot] |= bit(i)
    return LanguageModel(languages, table, bits)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept for testing: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, per_language: int = 600, longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Train on about ``per_language`` labelled documents of each language, of at most ``longest`` characters.

    Held-out documents take no part. The sample is drawn by a hash of the id,
    so it is the same each time and its size does not grow with the corpus.
    """
    labelled = pick(docs, id=id_col, text=text_col, lang=lang_col).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("id")) & (F.length("text") <= longest))
    share = {lang: per_language / count for lang, count in labelled.groupBy("lang").count().collect()}
    if not share:
        return train(pd.DataFrame({"lang": [], "text": []}))
    picked = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for lang, part in share.items():
        wanted = F.when(F.col("lang") == lang, picked < part).otherwise(wanted)
    return train(labelled.filter(wanted).select("lang", "text").limit(2 * per_language * len(share)).toPandas())


def predict(text: Column, model: LanguageModel, spark) -> Column:
    """The prediction for a text column, as a struct of ``lang`` and ``score``."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(text) for text in texts], columns=["lang", "score"])

    return predicted(text)


def languages(docs: DataFrame, model: LanguageModel | None = None, id_col: str = "doc_id", text_col: str = "text",
              lang_col: str = "lang") -> DataFrame:
    """Predicted language of every document: id, held_out, lang_pred, score.

    Texts that are null or without a letter are ``und``, as is everything if
    there is nothing to learn from. Ties go to the first language in order.
    """
    model = model or fit(docs, id_col=id_col, text_col=text_col, lang_col=lang_col)
    source = pick(docs, id=id_col, text=text_col).withColumn("found", predict(F.col("text"), model, docs.sparkSession))
    return source.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"),
                         F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
