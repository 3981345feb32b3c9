"""Duplicate groups agree with comparing all pairs, and odd rows have defined results."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallykit.llm import exact_dedup
from tallykit.llm.exact_dedup import chunk_hash, chunks, combine, exact_duplicates, fingerprint
from tallykit.llm.near_dedup import components, joined, near_duplicates


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(documents: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable from each document, from all pairs."""
    sets, root = {i: shingles(t) for i, t in documents.items()}, {i: i for i in documents}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def made_documents() -> dict[int, str | None]:
    """Invented texts: families of copies with more and more edits, quoted passages, short and empty ones."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(4000)]
    passage, found = rng.choices(words, k=40), []
    for size in (8, 30, 150, 600, 2500):
        base = rng.choices(words, k=size)
        for edits in range(0, 24):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + edits * size // 400)):
                copy[rng.randrange(size)] = rng.choice(words)
            found.append(" ".join(copy))
        found += [" ".join(rng.choices(words, k=size) + passage) for _ in range(8)]
    found += [None, "", "  \n", "one", "One", "one two three", "one two three", found[3].upper()]
    rng.shuffle(found)
    return dict(enumerate(found))


def test_near_duplicates_equal_all_pairs(spark):
    documents = made_documents()
    got = near_duplicates(spark.createDataFrame(list(documents.items()), "doc_id long, text string")).collect()
    want = linked(documents)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (want[r.doc_id] == r.doc_id) and r.n_shingles == len(shingles(documents[r.doc_id])) for r in got)


def test_blocks_join_a_long_list(spark, monkeypatch):
    from tallykit.llm import near_dedup

    documents = made_documents()
    docs = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    whole = near_dedup.links
    monkeypatch.setattr(near_dedup, "links", lambda *a, **k: whole(*a, **k, block=3))
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == linked(documents)


def test_blocks_of_long_texts_hold_fewer_sets(spark, monkeypatch):
    from tallykit.llm import near_dedup

    words = [f"w{i}" for i in range(1000)]
    docs = spark.createDataFrame([(i, " ".join(words + [f"end{i}"])) for i in range(60)], "doc_id long, text string")
    whole, compare = near_dedup.links, near_dedup.joined

    def bounded(sets, percent):
        assert sum(map(len, sets)) < 30_000
        return compare(sets, percent)

    monkeypatch.setattr(near_dedup, "joined", bounded)
    monkeypatch.setattr(near_dedup, "links", lambda *a, **k: whole(*a, **k, block_shingles=6_000))
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_meetings_are_in_proportion_to_a_family(spark):
    """Copies of one text in 24 lists; one in fifty is not linked to the others yet."""
    from tallykit.llm.near_dedup import first_meetings, open_meetings

    for size in (500, 5000, 20_000):
        lists = spark.range(size).selectExpr("id as `set`", "id", "100L as n_shingles", "explode(sequence(1L, 24L)) as key",
                                             f"{size}L as length", f"{100 * size}L as total")
        found = spark.range(size).selectExpr("id as node", "if(id % 50 = 0, id, 1L) as root")
        assert first_meetings(lists, 400, 8_000_000).count() <= 2.2 * size
        assert open_meetings(lists, found, 400, 8_000_000).count() <= 2.2 * 24 * size
        assert open_meetings(lists, found.selectExpr("node", "1L as root"), 400, 8_000_000).count() == 0


def test_copies_with_many_changes_of_their_own_need_not_meet(spark, monkeypatch):
    """Invented copies of one text, each with three words of its own: at most 73% of two are common, but for the last two."""
    from tallykit.llm import near_dedup

    documents = {}
    for i in range(60):
        words = [f"w{j}" for j in range(100)]
        for at in (10 + i % 15, 40 + i % 15, 70 + i % 15):
            words[at] = f"own{i}"
        documents[i] = " ".join(words)
    documents[60] = documents[59] + " end"
    meetings, whole = [], near_dedup.open_meetings

    def counted(*args):
        meetings.append(whole(*args).count())
        return whole(*args)

    monkeypatch.setattr(near_dedup, "open_meetings", counted)
    docs = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == linked(documents)
    assert meetings == [0]


def test_a_poor_estimate_does_not_hide_a_link():
    # Of the smallest numbers 217 of 294 are common (0.74), of all numbers 0.99.
    left, right = (np.r_[0:217, start:start + 78:2, 1000:9000] for start in (300, 301))
    assert joined([left, right], 85).tolist() == [0, 0]


def test_near_duplicates_of_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text, 1), (5, text, 1), (None, text, 1), (7, text + " h", 1), (8, None, 1)],
                                 "doc_id long, text string, Text int")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 5, False), (5, 5, True), (5, 5, True), (7, 7, True), (8, 8, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 120)}


def test_chunk_hashes_compose():
    data = random.Random(1).randbytes(5000)
    assert fingerprint(data, 64) == fingerprint(data, 4096)
    left, right = data[:1234], data[1234:]
    assert combine(chunk_hash(left), chunk_hash(right)) == chunk_hash(data)
    assert b"".join(chunks(data, 7)) == data


EXACT = [(1, "a b"), (2, "ab"), (3, " a  b"), (4, None), (5, ""), (6, "c"), (None, "c c"), (7, "cc"), (8, "d"), (8, "d")]


@pytest.mark.parametrize("collide", [False, True])
def test_exact_duplicates(spark, monkeypatch, collide):
    docs = spark.createDataFrame(EXACT, "doc_id long, text string")
    if collide:  # all fingerprints equal: the comparison of texts must tell them apart
        prints = exact_dedup.fingerprints(docs)
        from pyspark.sql import functions as F
        monkeypatch.setattr(exact_dedup, "fingerprints", lambda *a: prints.withColumn("fp", F.lit(0).cast("long")))
        monkeypatch.setattr(exact_dedup, "collisions", lambda *a: prints.select(F.lit(0).cast("long").alias("fp"), "n_bytes").distinct())
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 4, 2, True), (5, 4, 2, False), (6, 6, 1, True),
                   (None, 7, 2, False), (7, 7, 2, True), (8, 8, 2, True)}


def test_exact_digest_is_of_the_bare_text(spark):
    got = exact_duplicates(spark.createDataFrame([(1, "é \t\n x")], "doc_id long, text string")).first()
    assert got.text_sha256 == hashlib.sha256("éx".encode()).hexdigest()
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_fingerprints_of_different_texts_with_a_null_id(spark):
    left, right = "A0000000|", "B0000000A"
    assert fingerprint(left.encode(), 1 << 16) == fingerprint(right.encode(), 1 << 16)
    for ids in ((1, 2), (None, 2)):
        got = exact_duplicates(spark.createDataFrame(list(zip(ids, (left, right))), "doc_id long, text string")).collect()
        assert {(r.keep_id, r.group_size) for r in got} == {(i, 1) for i in ids}
