"""Secret scan, personal data and language ID against plain versions and held-out labels."""

import random
import re

import pandas as pd
import pytest

from tallykit.llm.language import languages, train as fit_languages
from tallykit.llm.personal_data import Field, find, patterns, personal_data, train
from tallykit.llm.secrets import candidates, secrets

# All names, numbers and keys here are made up for the tests.
PARTS = ["ann.lee", "@", "mail.example.com", ".", " ", "10.20.30.40", "999.1.1.1", "4111111111111111", "4111 1111 1111 1111",
         "+1 (555) 010-7788", "+", "12", "-", "x", "(", "\n", "é", "token = ", "Password:", "'abcdef12'", "AKIA", "ABCDEFGH12345678",
         "deadbeefdeadbeefdeadbeef", "=", "0"]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def check_digit(number: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(n - 9 if n > 9 else n for n in twice) % 10 == 0


PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and check_digit(digits(m[0]))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 16))) for _ in range(20_000)]


def test_patterns_equal_plain_regexes(texts):
    for text in texts:
        want = [(kind, m.start(), m.end()) for kind, (p, keep) in enumerate(PLAIN) for m in re.finditer(p, text) if keep(m)]
        assert patterns(text) == want, text


def test_secret_candidates_equal_plain_regexes(texts):
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for text in texts:
        want = ([(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 6]
                + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])
        assert [c[:3] for c in candidates(text) if c[1] < 3] == sorted(want), text


@pytest.mark.parametrize("text", ["a" * 200_000, "1" * 200_000, "1." * 100_000, "@" * 100_000, "f" * 200_000, "+1" * 100_000])
def test_long_runs_take_linear_time(text):
    patterns(text)
    candidates(text)


def test_ownership_separates_examples_from_live_keys(spark):
    example, live = "Xy7Kp2Qm9Zr4Lt8Wv3Ns6", "Bq5Td1Hf8Jc3Rn7Gx2Mk9"
    docs = spark.createDataFrame([(1, "a", f"use {example}"), (2, "b", f"use {example}"), (3, "c", f"key {live}, token = {example}"),
                                  (4, None, None), (5, "c", f"key {live}"), (5, "c", f"key {live}")],
                                 "doc_id long, source string, text string")
    got = sorted((r.doc_id, [(s.kind, s.repositories, s.owners, s.live) for s in r.spans]) for r in secrets(docs).collect())
    assert got == [(1, []), (2, []), (3, [("random", 2, 1, True), ("assign", 3, 3, False)]), (4, []),
                   (5, [("random", 2, 1, True)]), (5, [("random", 2, 1, True)])]
    assert secrets(spark.createDataFrame([], docs.schema)).count() == 0


@pytest.fixture(scope="module")
def field() -> Field:
    """Trained on texts in which every number has its full form."""
    rng = random.Random(6)
    return train([f"call +{rng.randrange(10**10, 10**12)} or {rng.randrange(99)} items of {rng.randrange(10**7)} at 3 o'clock" for _ in range(200)]
                 + [f"order {rng.randrange(10**11)} paid by {card(rng)}, see a{rng.randrange(99)}@mail.example.com" for _ in range(100)])


def card(rng: random.Random) -> str:
    """A made-up card number with a right check digit."""
    number = f"4{rng.randrange(10**14):014}"
    return next(number + str(d) for d in range(10) if check_digit(number + str(d)))


@pytest.mark.parametrize("again", ["15550107788", "5550107788", "1 555 010 7788", "(555) 010-7788", "555.010.7788"])
def test_repeated_number_is_found_without_its_prefix(field, again):
    for number in ("+15550107788", "+1 (555) 010-7788"):
        text = f"call {number} today, yes call {again} soon, not 42"
        [(base, added)] = find([text], field)
        assert [kind for kind, _, _ in base] == [3]
        assert [(kind, text[start:end].strip("()")) for kind, start, end in added] == [(3, again.strip("()"))]
        assert find([f"call {again} soon, not 42"], field) == [([], [])]  # nothing to be consistent with


def test_hidden_repetitions_in_unseen_texts(field):
    rng, right, wrong, hidden = random.Random(9), 0, 0, 0
    for _ in range(300):
        phone, paid, other = str(rng.randrange(10**9, 10**13)), card(rng), str(rng.randrange(10**9, 10**13))
        shown = [(3, phone[rng.randrange(3):]), (2, "/".join(paid[i:i + 4] for i in range(0, 16, 4)))]
        text = f"ring +{phone}, pay with {paid}; ticket {other}. Then {shown[0][1]} rang and {shown[1][1]} was charged"
        found = {(kind, text[start:end]) for kind, start, end in find([text], field)[0][1]}
        hidden, right, wrong = hidden + 2, right + len(found & set(shown)), wrong + len(found - set(shown))
    assert right >= 0.95 * hidden and wrong <= 0.02 * hidden, (right, wrong, hidden)


def test_field_without_texts():
    assert find(["call 15550107788"], train([])) == [([], [])]


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ann.lee@mail.example.com"), (3, "ann.lee@mail.example.com")], "doc_id long, text string")
    got = sorted((r.doc_id, len(r.spans)) for r in personal_data(docs).collect())
    assert got == [(1, 0), (2, 0), (3, 1), (3, 1)]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = languages(docs).join(docs, "doc_id").filter("held_out and lang is not null").select("lang", "lang_pred").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_language_of_odd_rows(spark):
    rows = [(i, text, lang) for i in range(40) for text, lang in (("the thing and the other thing", "en"), ("der Hund und die Katze", "de"))]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 !", None), (92, "", "de"), (None, "und die", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in languages(docs).filter("doc_id >= 90 or doc_id is null").collect()}
    assert got == {90: "und", 91: "und", 92: "und", None: "de"}
    assert languages(spark.createDataFrame([], docs.schema)).count() == 0


def test_more_languages_than_a_word_has_bits():
    rng = random.Random(2)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(20)] for i in range(70)}
    rows = [(name, " ".join(rng.choices(own, k=60))) for name, own in words.items() for _ in range(5)]
    model = fit_languages(pd.DataFrame(rows, columns=["lang", "text"]))
    assert all(model.predict(" ".join(own))[0] == name for name, own in words.items())
