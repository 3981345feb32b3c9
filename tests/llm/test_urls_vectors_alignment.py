"""URL filter, whitening and token alignment against plain versions and held-out examples."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tallykit.llm.alignment import aligned_tokens
from tallykit.llm.jobs import aligned_documents, judged_pages, whitened_embeddings
from tallykit.llm.url_filter import fit, judged_urls, scored
from tallykit.llm.whitening import leading_eigenvectors, whitened

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[cut:]
    return rest[:cut].translate({c: c + 32 for c in range(65, 91)}), path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]


def judged_plainly(url: str | None) -> tuple:
    host, path = parts(url)
    fit_ = [(len(rule), rule, verdict) for rule, verdict in RULES for site, start in [rule.split("/", 1)]
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
    return (host, path, *(max(fit_)[1:] if fit_ else (None, None)))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_pages_are_judged_by_the_longest_rule(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = judged_pages(spark, path)
    assert got.dtypes == [("page_id", "bigint"), ("host", "string"), ("path", "string"), ("rule", "string"), ("verdict", "string"), ("score", "double")]
    urls = spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url").collect()
    rows = got.collect()
    want = Counter((r.page_id, *judged_plainly(r.url)[:3]) for r in urls)
    assert Counter((r.page_id, r.host, r["path"], r.rule) for r in rows) == want
    verdicts = {rule: verdict for rule, verdict in RULES}
    assert all(r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in rows)


def test_odd_urls(spark):
    odd = ["http://COM/", "x://a.com", "://net/es/?a=/en/", "a://b://c.com/en/", "http://xcom/", "http://www.Example.com/en/ü#/", "http://example.com/EN/",
           None, "", "no scheme", "http://", "http://a.org/" + "x" * 300_000, "http://é.com/é\n?é"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(odd)], "page_id long, url string, Url string, PAGE_ID string")
    got = judged_urls(pages, allow=[r for r, v in RULES if v == "allow"], block=[r for r, v in RULES if v == "block"])
    assert sorted((r.page_id, r.host, r["path"], r.rule) for r in got.collect()) == [(i, *judged_plainly(u)[:3]) for i, u in enumerate(odd)]
    assert judged_urls(pages.limit(0), ["com/"], ["net/"]).count() == 0
    without = judged_urls(pages, [], ["nowhere/"]).collect()
    assert {r.verdict for r in without} == {"allow"} and len(without) == len(odd)


def test_models_judge_unseen_urls(spark):
    # Made-up sites; both kinds share their hosts' endings, and only the words differ.
    rng = random.Random(5)
    good, bad = ["garden", "history", "library", "recipes", "museum", "physics"], ["casino", "jackpot", "pills", "betting", "poker", "xxx"]

    def url(accepted: bool) -> str:
        words = good if accepted else bad
        return f"https://{rng.choice(words)}{rng.randrange(99)}.example.org/{rng.choice(words)}-{rng.choice(words)}/{rng.randrange(10**6)}"

    def table(count: int):
        return spark.createDataFrame([(url(i % 3 > 0), i % 3 > 0) for i in range(count)], "url string, accepted boolean")

    model = fit(table(3000))
    assert model.limit > -np.inf
    found = scored(table(600), model, spark).collect()
    assert sum((r.score >= model.limit) == r.accepted for r in found) >= 0.99 * len(found)


def exact_whitening(rows: list[tuple[int, list | None]], components: int = 4) -> dict:
    """From the covariance matrix in full."""
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.unique([v for _, v in kept], axis=0)
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = [int(s) for s in x.sum(axis=0)]
    return {(i, c + 1): (len(x), sum((len(x) * int(a) - s) ** 2 for a, s in zip(v, total)),
                         (v - x.mean(axis=0)) @ vectors[:, c] / np.sqrt(values[c]), values[c] / np.trace(covariance)) for i, v in kept for c in range(components)}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_whitening_equals_the_full_matrix(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = whitened_embeddings(spark, path)
    assert got.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                          ("explained", "double"), ("identity_error", "double")]
    want = exact_whitening([tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()])
    rows = got.collect()
    signs = {c: np.sign(sum(r.whitened * want[r.vec_id, c][2] for r in rows if r.component == c)) for c in range(1, 5)}
    assert {(r.vec_id, r.component) for r in rows} == set(want)
    for r in rows:
        n, deviation, value, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(signs[r.component] * r.whitened - value) < 1e-9 and abs(r.explained - explained) < 1e-12


def test_eigenvectors_of_a_large_matrix():
    rng = np.random.default_rng(3)
    turn, values = np.linalg.qr(rng.standard_normal((400, 400)))[0], np.sort(rng.exponential(size=400))[::-1]
    matrix, passes = turn * values @ turn.T, []
    found, vectors = leading_eigenvectors(lambda u: passes.append(1) or matrix @ u, 400, 4)
    assert np.abs(found - values[:4]).max() < 1e-12 and np.abs(matrix @ vectors - vectors * found).max() < 1e-11 and len(passes) < 200
    for small in (np.eye(5), np.zeros((3, 3)), np.diag([3.0, 3, 3, 1, 0]), np.ones((70, 70))):
        found, vectors = leading_eigenvectors(lambda u: small @ u, len(small), 3)
        assert np.abs(small @ vectors - vectors * found).max() < 1e-12 and np.abs(vectors.T @ vectors - np.eye(3)).max() < 1e-12


def test_vectors_that_cannot_be_whitened(spark):
    schema = "vec_id long, embedding array<float>, Embedding string"
    nan, infinite = float("nan"), float("inf")
    odd = [(1, None, "x"), (2, [nan, 1.0], "x"), (3, [infinite, 1.0], "x"), (4, [None, 1.0], "x"), (5, [], "x")]
    assert whitened(spark.createDataFrame([], schema)).count() == whitened(spark.createDataFrame(odd, schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], schema)).count() == 0
    line = whitened(spark.createDataFrame([*odd, (6, [1.0, 2.0], "x"), (6, [1.0, 2.0], "x"), (7, [3.0, 2.0], "x"), (8, [1.0], "x")], schema)).collect()
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 9), r.explained) for r in line) == [(6, 1, 2, 1, 1), (6, 1, 2, 1, 1), (7, 1, 2, 1, 1)]


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    """Whole texts through the two libraries, and all pairs of tokens that share bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    left, right = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    left.encode_special_tokens = True
    shown = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    shown |= {chr(256 + k): c for k, c in enumerate(c for c in range(256) if chr(c) not in shown)}
    assert ByteLevel().decode(["Ġa"]) == " a"
    found = []
    for text in texts:
        a, b = left.encode(" " + (text or ""), add_special_tokens=False), right.encode(text or "", out_type=str)
        a_bytes = [bytes(shown[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append(None)
            continue
        spans = [[(end - len(t), end) for t, end in zip(tokens, np.cumsum([len(t) for t in tokens]).tolist())] for tokens in (a_bytes, b_bytes)]
        b_ids = right.encode(text)
        links = [(a.ids[i], b_ids[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        cut = [";".join(",".join(str(i) for i, (_, e) in zip(ids, span) if before < e <= end) for ids, span in ((a.ids, spans[0]), (b_ids, spans[1])))
               .replace(";", "|") for before, end in zip([0, *ends], ends)]
        found.append((len(a.ids), len(b_ids), links, cut))
    counts = Counter(link for f in found if f for link in f[2])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(f[0], f[1], len(f[3]), len(f[2]), sum(counts[link] == most[link[1]] for link in f[2]), sum(counts[link] for link in f[2]),
             hashlib.sha256(";".join(f[3]).encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "") for f in found]


def odd_texts() -> list[str | None]:
    rng = random.Random(8)
    pieces = ["the", "The", " ", " ", " ", "  ", "\n", "\r", "\r\n", "\t", ";", ";\r", "\xa0", "\x85", "\x1c", "\u3000", "don't", "'s", "naïve", "日本語", "😀", "é",
              "e\u0301", "<|endoftext|>", "<s>", "</s>", "<0x41>", "12", "3", ".", "...", "x" * 60, "\x00", "ßtraße", "()", "{", "▁"]
    return [None, "", " ", "\n", "▁", "a▁b", *["".join(rng.choices(pieces[:-1], k=rng.randrange(1, 14))) for _ in range(700)],
            *["".join(rng.choices(pieces, k=9)) for _ in range(60)]]


@pytest.mark.parametrize("at_once", [2_000_000, 300])
def test_alignment_equals_whole_texts(spark, at_once):
    texts = odd_texts()
    texts += texts[:300] + ["a copy of this text"] * 400
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, TEXT string")
    got = sorted(tuple(r) for r in aligned_tokens(docs, links_at_once=at_once).collect())
    for (i, *row), want in zip(got, aligned_plainly(texts), strict=True):
        assert tuple(row) == want, texts[i]


def test_alignment_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    docs = sorted(docs, key=lambda r: len(r.text or ""))[:250]
    got = aligned_documents(spark, odd_dir)
    assert [kind for _, kind in got.dtypes] == ["bigint"] * 7 + ["string"]
    want = {r.doc_id: row for r, row in zip(docs, aligned_plainly([r.text for r in docs]))}
    rows = [r for r in got.collect() if r.doc_id in want]
    # Counts over all documents can't be had from a part of them, all else can.
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) for r in rows} == {i: (*w[:4], w[6]) for i, w in want.items()}
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alignment_of_a_very_long_text(spark):
    rng = random.Random(1)
    text = " ".join(rng.choice(["alpha", "beta", "gamma\n", "δέλτα"]) for _ in range(300_000)) + "z" * 200_000
    row = aligned_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_groups > 300_000 and row.n_links == row.n_a + row.n_b - row.n_groups
