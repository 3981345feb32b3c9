"""Archives read back as written, vector search finds what brute force finds, and the pipeline keeps the right documents."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallykit.llm.top_k import top_k
from tallykit.llm.warc import archived_pages, open_folder


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "same"), (2, "u\n", "same"), (3, None, None), (4, "v", ""), (5, "w", "é" * 5000), (9, "x", "same"), (9, "x", "same")]
    got = sorted(tuple(r) for r in archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}").collect())
    last = {"same": 9, "": 4, "é" * 5000: 5}
    want = []
    for page, _, html in pages:
        payload, first = (html or "").encode(), last[html or ""]
        want.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if page == first else "revisit", None if page == first else first))
    assert got == sorted(want, key=str) or got == sorted(want, key=lambda r: r[0])
    archives = [p for p in Path(tmp_path, "archives").iterdir() if p.name.endswith(".gz")]
    assert sum(gzip.decompress(p.read_bytes()).count(b"WARC/1.1\r\n") for p in archives) == len(pages)
    assert archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archive_folders_on_shared_storage(spark):
    store, path = open_folder("s3a://bucket/archives?region=us-east-1")
    assert store.type_name == "s3" and path == "bucket/archives"
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    with pytest.raises(pa.ArrowInvalid):
        archived_pages(pages, "nosuch://bucket/archives")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(900, 6)), 2)
    vectors[100:140] = vectors[100]  # ties
    whole = np.floor(64 * vectors)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5040, [float("nan")] * 6), (5060, [1.0, 2.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = sorted(tuple(r) for r in top_k(docs, F.col("id") % 20 == 0, k=20, block_numbers=60).collect())
    want = []
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want
    assert top_k(spark.createDataFrame([], docs.schema), F.col("id") % 20 == 0).count() == 0


def test_repeated_vector_finds_its_copy(spark):
    docs = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in top_k(docs, F.col("id") == 0, k=1).collect()) == [(0, 1, 0, 4096)] * 2


def test_pipeline_drops_copies_with_several_edits(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(210)]
    edited = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(words)]  # 186 of 226 shingles in common: 0.82
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[:150]))], "doc_id long, text string")
    left = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_pipeline_keeps_one_of_each_group(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(1)
    words = "the thing and other of with from that have this they will would there their what about which when make".split()

    def text(size: int) -> list[str]:
        return [rng.choice(words) + str(rng.choice("abcdefghij")) for _ in range(size)]

    first, near = text(200), text(200)
    edited = near[:100] + ["changed"] + near[101:]
    rows = [(1, " ".join(first)), (2, "\n".join(first)), (3, " ".join(near)), (4, " ".join(edited)), (5, None), (6, "12 34"),
            (7, " ".join(text(50)) + " ann.lee@mail.example.com"), (7, None)] + [(i, " ".join(text(60))) for i in range(10, 60)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {1, 3, 7, *range(10, 60)}
    assert kept[7].text.endswith(" [email]") and kept[7].n_chars == len(kept[7].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_pipeline_stages_take_any_columns(spark):
    import corpus_pipeline

    words = "the thing and other of with from that have this they will would there".split()
    rows = [(i, " ".join(words[i % 14:] + words) + f" item{i}", "en", f"own{i}", i, "kept", True, "x") for i in range(40)]
    rows.append((99, " ".join(f"{w}{i}" for i, w in enumerate(words * 30_000)), "en", "long", 1, "kept", False, None))
    schema = "doc_id long, text string, lang string, Text string, _id int, _language string, _known boolean, `a.b` string"
    docs, want = spark.createDataFrame(rows, schema), {r[0]: r[3:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        found = {r[0]: tuple(r)[3:] for r in left.collect()}
        assert found and all(want[i] == others for i, others in found.items()), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
    assert dict(corpus_pipeline.STAGES)["packing"](spark, docs, "").select("doc_id").distinct().count() == len(rows)
    assert dict(corpus_pipeline.STAGES)["packing"](spark, docs.limit(0), "").count() == 0
