"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find what has the full form of an e-mail address, IP address, payment
card or phone number. The random field then looks at these and at all other tokens
with a digit or an @ sign. Neighbouring tokens share a potential, and so do distant
ones that repeat or resemble each other: a number that is given in full once is
recognised where it returns without its prefix or with other separators. The
field learns this from such repetitions, written behind the texts it is trained on.
The graph has loops, so labels come from loopy message passing over all texts of a
batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tallykit.llm.common import pick

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is none
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)(?=[^\s0-9@]*[0-9@])\S+")
_NOT_DIGIT = re.compile(r"[^0-9]")
_NUMBER_PART = re.compile(r"[0-9().+-]+[,;:!?]*")
TAIL = 7  # numbers with as many last digits in common are similar

Span = tuple[int, int, int]  # kind as its place in KINDS, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) if i % 2 == 0 else 2 * int(d) - 9 * (d > "4") for i, d in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def emails(text: str) -> Iterable[Span]:
    """Addresses around each @ sign; long runs of letters cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield 0, start, done
        at = text.find("@", done)


def patterns(text: str) -> list[Span]:
    """Spans with the full form of each kind, by kind and start."""
    found = list(emails(text))
    if _SIGN.search(text):
        found += [(1, m.start(), m.end()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        found += [(2, m.start(), m.end()) for m in _CARD.finditer(text)
                  if 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits)]
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class Graph:
    """Tokens of some texts as nodes, with their features and edges to other tokens."""

    text: np.ndarray  # number of the text
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray  # a row of feature numbers per node
    label: np.ndarray  # from the patterns
    chain: np.ndarray  # pairs of neighbouring tokens
    skip: np.ndarray  # pairs of distant, similar tokens


FEATURES = 256


def features(token: str, digits: str) -> list[int]:
    """Shape of a token: how many digits and letters it has, its signs, and whether a long number has a right check digit."""
    letters = sum(c.isalpha() for c in token)
    signs = sum(1 << i for i, c in enumerate("@.-+()") if c in token)
    number = min(len(digits), 20) + 200 * (len(digits) > 12 and not luhn(digits))
    return [number, 32 + min(letters, 20), 64 + signs, 128 + 8 * min(token.count("."), 7) + min(token.count("-"), 7)]


def units(text: str, known: list[Span]) -> list[tuple[int, int, int]]:
    """Start, end and label of the nodes of a text: known spans, and other tokens with a digit or @.

    Number tokens side by side are one node if they repeat a known card or phone
    number, whole or without its first digits.
    """
    known, at, found = sorted(known, key=lambda s: s[1]), 0, []
    for m in _TOKEN.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        inside = at < len(known) and known[at][1] < m.end()
        unit = (known[at][1], known[at][2], known[at][0] + 1) if inside else (m.start(), m.end(), 0)
        if not found or found[-1] != unit:
            found.append(unit)
    numbers = {_NOT_DIGIT.sub("", text[start:end]) for kind, start, end in known if kind >= 2}
    endings = {digits[i:] for digits in numbers for i in range(len(digits) - TAIL + 1)}
    if not endings:
        return found
    joined, i = [], 0
    while i < len(found):
        digits, last = "", i
        for j in range(i, len(found)):
            start, end, label = found[j]
            if label or len(digits) > 20 or j > i and start - found[j - 1][1] != 1 or not _NUMBER_PART.fullmatch(text, start, end):
                break
            digits += _NOT_DIGIT.sub("", text[start:end])
            if digits.lstrip("0") in endings:
                last = j
        joined.append((found[i][0], found[last][1], found[i][2]))
        i = last + 1
    return joined


def graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    """Nodes and edges of some texts. Similar nodes end in the same digits, or have the same letters and digits."""
    nodes, chain, skip = [], [], []
    for number, (text, known) in enumerate(zip(texts, spans)):
        if not _SIGN.search(text):
            continue
        last, seen = None, {}
        for start, end, label in units(text, known):
            token = text[start:end]
            digits = _NOT_DIGIT.sub("", token)
            node = len(nodes)
            nodes.append((number, start, end, features(token, digits), label))
            if last is not None and start - nodes[last][2] <= 1:
                chain.append((last, node))
            key = digits[-TAIL:] if len(digits) >= 5 else "".join(filter(str.isalnum, token.lower()))
            if key in seen:  # to the one before it, so that a frequent token has few edges
                skip.append((seen[key], node))
            seen[key] = last = node
    number, start, end, shape, label = zip(*nodes) if nodes else ((),) * 5
    return Graph(np.array(number, np.int64), np.array(start, np.int64), np.array(end, np.int64),
                 np.array(shape, np.int64).reshape(-1, 4), np.array(label, np.int64),
                 np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2))


def with_repetitions(text: str) -> tuple[str, list[Span]]:
    """A text and its spans, with each card and phone number repeated behind it in a form that no pattern finds.

    Forms take turns by the number's last digits. The repetition has the label of its number. Beside it stands another number of
    the same shape, which repeats nothing and has no label: so the link decides, not the shape.
    """
    more: list[Span] = []
    for kind, start, end in patterns(text):
        digits = _NOT_DIGIT.sub("", text[start:end])
        if kind == 3:
            forms = [digits, digits[1:], digits[2:], f"{digits[:-7]}-{digits[-7:-4]}-{digits[-4:]}"]
        else:
            forms = [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))] if kind == 2 else []
        for form in forms and [forms[int(digits[-2:]) % len(forms)]]:
            if len(_NOT_DIGIT.sub("", form)) >= TAIL:
                text += " and "
                more.append((kind, len(text), len(text) + len(form)))
                text += f"{form} and {form[::-1]}"
    found = patterns(text)
    return text, found + [s for s in more if all(s[2] <= start or end <= s[1] for _, start, end in found)]


@dataclass
class Field:
    """Potentials of the random field: of features, of neighbours and of similar tokens."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, g: Graph, rounds: int = 10) -> np.ndarray:
        """Most probable label of each node by loopy message passing; labels from patterns are given."""
        score = self.shape[g.features].sum(axis=1)
        score[np.arange(len(g.label)), g.label] += np.where(g.label > 0, 20.0, 0.0)
        source = np.concatenate([g.chain[:, 0], g.chain[:, 1], g.skip[:, 0], g.skip[:, 1]])
        target = np.concatenate([g.chain[:, 1], g.chain[:, 0], g.skip[:, 1], g.skip[:, 0]])
        if not len(source):
            return score.argmax(axis=1)
        n, s = len(g.chain), len(g.skip)
        weight = np.concatenate([np.broadcast_to(w, (k, LABELS, LABELS)) for w, k in (
            (self.chain, n), (self.chain.T, n), (self.skip, s), (self.skip.T, s))])
        back = np.concatenate([np.arange(n) + n, np.arange(n), np.arange(s) + 2 * n + s, np.arange(s) + 2 * n])
        message = np.zeros((len(source), LABELS))
        for _ in range(rounds):
            belief = score.copy()
            np.add.at(belief, target, message)
            sent = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + weight, axis=1)
            message = 0.5 * message + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        np.add.at(score, target, message)
        return score.argmax(axis=1)


def train(texts: list[str], steps: int = 300, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Fit the potentials to the labels of patterns and their repetitions by pseudo-likelihood: each label given those around it."""
    g = graph(*zip(*map(with_repetitions, texts))) if texts else graph([], [])
    field = Field(np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    if not len(g.label):
        field.shape[:, 0] = 1.0
        return field
    true = np.eye(LABELS)[g.label]
    past = [np.full_like(w, 1e-6) for w in (field.shape, field.chain, field.skip)]
    for _ in range(steps):
        score = field.shape[g.features].sum(axis=1)
        for pairs, w in ((g.chain, field.chain), (g.skip, field.skip)):
            np.add.at(score, pairs[:, 1], w[g.label[pairs[:, 0]]])
            np.add.at(score, pairs[:, 0], w[:, g.label[pairs[:, 1]]].T)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        missed = true - chance / chance.sum(axis=1, keepdims=True)
        up = [np.zeros_like(w) for w in past]
        for column in g.features.T:
            np.add.at(up[0], column, missed)
        for k, pairs in ((1, g.chain), (2, g.skip)):
            np.add.at(up[k], g.label[pairs[:, 0]], missed[pairs[:, 1]])
            np.add.at(up[k].T, g.label[pairs[:, 1]], missed[pairs[:, 0]])
        for w, slope, squares in zip((field.shape, field.chain, field.skip), up, past):
            slope = slope / len(g.label) - decay * w
            squares += slope**2
            w += rate * slope / np.sqrt(squares)
    return field


def fit(docs: DataFrame, documents: int = 1000, longest: int = 20_000, text_col: str = "text") -> Field:
    """Train on at most ``documents`` texts with a digit or @, of at most ``longest`` characters.

    They come from a share of the corpus drawn by hash, ten times as many
    documents as are wanted, and in its order, so what reaches the driver does not
    grow with the corpus, nor depend on how it is partitioned.
    """
    share = 10 * documents / max(1, docs.count())
    drawn = pick(docs, text=text_col).filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share)
    texts = drawn.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest)).orderBy(F.xxhash64("text"), "text").limit(documents)
    return train(sorted(row.text for row in texts.collect()))


def bare(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation around it."""
    own = text[start:end]
    return end - len(own.lstrip("\"'[{<,;:!?*&$%.")), start + len(own.rstrip("\"']}>,;:!?*&$%."))


def find(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and those that only the field finds, joined where tokens touch."""
    spans = [patterns(text) for text in texts]
    g = graph(texts, spans)
    labels = field.label(g) if len(g.label) else g.label
    added: list[list[Span]] = [[] for _ in texts]
    for i in np.nonzero((labels > 0) & (g.label == 0))[0]:
        own, kind, start, end = added[g.text[i]], int(labels[i]) - 1, int(g.start[i]), int(g.end[i])
        if own and own[-1][0] == kind and start - own[-1][2] <= 1:
            start = own.pop()[1]
        own.append((kind, start, end))
    for text, own in zip(texts, added):
        own[:] = [(kind, start, end) for kind, a, b in own for start, end in [bare(text, a, b)] if start < end]
    return list(zip(spans, added))


def detect(text: Column, field: Field, spark) -> Column:
    """Spans of personal data: an array of (kind, start, end, pattern), where pattern tells if it has the full form."""
    sent = spark.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<kind:int,start:long,end:long,pattern:boolean>>")
    def detected(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "start": start, "end": end, "pattern": full}
                           for spans, full in ((base, True), (added, False)) for kind, start, end in spans]
                          for base, added in find(texts.fillna("").tolist(), sent.value)])

    return detected(text)


def mask(text: Column, field: Field, spark) -> Column:
    """The text with personal data replaced by its kind in brackets; null stays null."""
    sent = spark.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = texts.copy()
        for row, (base, added) in enumerate(find(texts.fillna("").tolist(), sent.value)):
            text = texts.iloc[row]
            parts, at = [], 0
            for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            if parts:
                out.iloc[row] = "".join(parts) + text[at:]
        return out

    return masked(text)


def personal_data(docs: DataFrame, field: Field | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: id and spans (kind, start, end, pattern), by kind and start.

    Positions count code points. Null texts have no spans; repeated rows get a
    row each. Without texts to learn from, only the patterns count.
    """
    field = field or fit(docs, text_col=text_col)
    found = pick(docs, id=id_col, text=text_col).withColumn("spans", detect(F.col("text"), field, docs.sparkSession))
    names = F.array(*map(F.lit, KINDS))
    return found.select(F.col("id").alias(id_col), F.transform(F.array_sort("spans"), lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["pattern"].alias("pattern"))).alias("spans"))
