"""Prepare a document corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of the documents table, so stages can be run on their own:

1. ``language`` drops documents without a recognisable language.
2. ``exact_duplicates`` keeps one of the documents that differ in white space at most.
3. ``near_duplicates`` keeps one document of each group of near-duplicates.
4. ``personal_data`` replaces personal data by its kind.
5. ``packing`` cuts documents into pieces and packs these into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallykit.llm import exact_dedup, language, near_dedup, packing, personal_data
from tallykit.llm.common import store


def _placed(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """The documents with columns named by position, and these names of doc_id and text, so that no other column can clash."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), *[f"c{docs.columns.index(name)}" for name in ("doc_id", "text")]


def keep_recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which the language model recognises at least something; those without text or letters go."""
    placed, _, text = _placed(docs)
    found = placed.withColumn("language", language.predict(F.col(text), language.fit(docs), spark))
    return found.filter((F.col("language.lang") != language.UNKNOWN) & (F.col("language.score") > 0)).drop("language").toDF(*docs.columns)


def _without(docs: DataFrame, judged: DataFrame, once: bool = False) -> DataFrame:
    """Documents but for those judged (id, .., kept) not to be kept; an id that stands on several texts goes only if all of them do.

    With ``once``, rows that repeat id and text count once. They already lie
    together after the join, so that takes no further shuffle.
    """
    def keyed(df: DataFrame, id_col: str) -> DataFrame:  # null ids are equal to each other
        return df.withColumns({"known": F.col(id_col).isNotNull(), "id": F.coalesce(F.col(id_col), F.lit(0))})

    placed, id_col, text = _placed(docs)
    dropped = keyed(judged, "doc_id").groupBy("known", "id").agg(F.max("kept").alias("kept")).filter("not kept")
    left = keyed(placed, id_col).join(dropped, ["known", "id"], "left_anti")
    return (left.dropDuplicates(["known", "id", text]) if once else left).select(*placed.columns).toDF(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most; repeated rows count once."""
    return _without(docs, exact_dedup.exact_duplicates(docs), once=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80% of common five-word shingles."""
    return _without(docs, near_dedup.near_duplicates(docs, percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars``, if there, brought up to date."""
    placed, _, text = _placed(docs)
    masked = placed.withColumn(text, personal_data.mask(F.col(text), personal_data.fit(docs), spark))
    if "n_chars" in docs.columns:
        masked = masked.withColumn(f"c{docs.columns.index('n_chars')}", F.length(text).cast("long"))
    return masked.toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_documents(docs, capacity=2048)


STAGES = [
    ("language", keep_recognised),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
