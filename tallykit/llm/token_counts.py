"""Count tokens with a finite-state transducer compiled from a BPE vocabulary.

The transducer reads one character at a time, and each transition carries the
change in the number of tokens. It rests on a property of BPE: the tokens of a
prefix, up to where its last token starts, are the tokens of the shorter prefix.
So the last token at each position decides everything, and only the positions
that a later token could still reach back to belong to the state. Transitions
are compiled when text first takes them.

A stretch of text maps the state before it to the state after it and a count.
Since a space after a word always leads to the same state, the map of a chunk is
short: the characters before its first word boundary, a count, and one final
state. Maps of neighbouring chunks compose, and a running composition over the
chunks of a long text gives its total.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallykit.llm.common import pick, strings, tokenizer_file
from tallykit.llm.segments import Recent

NEVER = float("-inf")
SPACE = "▁"  # stands for a space in the vocabulary


class Transducer:
    """Deterministic transducer whose transitions carry token counts. State 0 is the start of a word."""

    def __init__(self, scores: dict[str, float], max_states: int = 300_000):
        self.scores, self.max_states = scores, max_states
        self.prefixes = {piece[:end] for piece in scores for end in range(1, len(piece))}
        self.adjacent: dict[tuple[str | None, str], bool] = {}
        self.reset()

    def reset(self, state: int = 0) -> int:
        """Forget all states but the start and the given one; returns its new number."""
        kept = self.states[state] if state else None
        # A state is the reachable suffix and, at each position from its start on,
        # the last token there and the token count relative to the current one.
        start = ("", ((None, 0),))
        self.states, self.numbers, self.moves = [start], {start: 0}, [{}]
        self.reaches: dict[str, tuple[list[int], int, list[bool]]] = {}
        return self.number(kept) if kept else 0

    def number(self, key: tuple) -> int:
        """The number of a state, new if it isn't known yet."""
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.numbers[key]

    def merged(self, text: str) -> list[str]:
        """Plain BPE: join the adjacent pair with the best score, leftmost first, until none is left."""
        score = self.scores.get
        parts = list(text)
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def follows(self, left: str | None, right: str) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side."""
        key = (left, right)
        if key not in self.adjacent:
            if len(self.adjacent) >= 1_000_000:
                self.adjacent.clear()
            self.adjacent[key] = self.merged((left or "") + right) == ([left, right] if left else [right])
        return self.adjacent[key]

    def reach(self, text: str) -> tuple[list[int], int, list[bool]]:
        """Where the last token may start, where the reachable suffix starts, and which of its positions matter."""
        if text not in self.reaches:
            starts = [i for i in range(len(text)) if text[i:] in self.scores]
            open_ = [text[i:] in self.prefixes for i in range(len(text))]
            keep = open_.index(True) if True in open_ else len(text)
            self.reaches[text] = starts, keep, open_[keep:]
        return self.reaches[text]

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """Find, and remember, the state after ``char`` and the change in the token count."""
        suffix, window = self.states[state]
        if char not in self.scores:  # its bytes become tokens of their own
            move = (0, len(char.encode()))
        else:
            text = suffix + char
            starts, keep, matter = self.reach(text)
            for start in starts:  # the last token is the only one that may follow the token before it
                before, count = window[start]
                if self.follows(before, text[start:]):
                    break
            change = count + 1
            # Positions where no piece can start any more are the same for all that follows.
            after = [(at[0], at[1] - change) if m else None for at, m in zip(window[keep:], matter)]
            move = (self.number((text[keep:], (*after, (text[start:], 0)))), change)
        self.moves[state][char] = move
        return move

    def run(self, text: str, state: int = 0) -> tuple[int, int]:
        """State after the text, and the number of tokens it adds. Within a long word, too, states stay below their limit."""
        total, moves = 0, self.moves
        for char in text:
            move = moves[state].get(char)
            if move is None:
                if len(self.states) >= self.max_states:
                    state, moves = self.reset(state), self.moves
                move = self.compile(state, char)
            state = move[0]
            total += move[1]
        return state, total


class WordCounts(Recent):
    """Tokens of each word after a space, by the transducer from its start state."""

    def __init__(self, transducer: Transducer, prefix: str, size: int = 200_000):
        super().__init__(size)
        self.transducer, self.prefix = transducer, prefix

    def compute(self, word: str) -> int:
        return self.transducer.run(self.prefix + word)[1]


@dataclass(frozen=True)
class ChunkMap:
    """What a stretch of text does to the transducer.

    ``head`` is what precedes the first word boundary and depends on the state
    before it. After the boundary, ``count`` tokens follow and ``tail`` is the
    unfinished last word; a chunk without a boundary is all head.
    """

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts the tokens of texts for one vocabulary."""

    def __init__(self, content: bytes, chunk_chars: int = 1 << 16):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("the vocabulary has pieces that run over a word boundary")
        self.chunk_chars, transducer = chunk_chars, Transducer(scores)
        self.spaced, self.bare = WordCounts(transducer, SPACE), WordCounts(transducer, "", size=50_000)
        self.newline = None if "\n" in scores else 1  # a line break outside the vocabulary is one byte token

    def words(self, text: str) -> int:
        """Tokens of text that starts at a word boundary with a space, given without that space."""
        if self.newline is None or SPACE in text or "  " in text or " \n" in text or text[0] == " " or text[-1] == " ":
            return self.runs(SPACE + text.replace(" ", SPACE))
        first, *lines = text.split("\n")
        total = sum(map(self.spaced.__getitem__, first.split(" "))) if first else self.spaced[""]
        for line in lines:
            start, *rest = line.split(" ")
            total += self.newline + (self.bare[start] if start else 0) + sum(map(self.spaced.__getitem__, rest))
        return total

    def runs(self, text: str) -> int:
        """Tokens of text in which any number of spaces may stand together."""
        total, at = 0, 0
        while at < len(text):
            word = at
            while word < len(text) and text[word] == SPACE:
                word += 1
            end = text.find(SPACE, word)
            end = len(text) if end < 0 else end
            total += self.bare[text[at:end]]
            at = end
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _boundary(chunk)
        if first < 0:
            return ChunkMap(chunk)
        last = _last_boundary(chunk)
        return ChunkMap(chunk[:first], self.runs(chunk[first:last]), chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if left.tail is None:
            joined = self.chunk_map(left.head + right.head)
            if right.tail is None:
                return joined
            if joined.tail is None:
                return ChunkMap(joined.head, right.count, right.tail)
            return ChunkMap(joined.head, joined.count + self.runs(joined.tail) + right.count, right.tail)
        middle = left.tail + right.head
        if right.tail is None:
            split = _last_boundary(middle)
            return (ChunkMap(left.head, left.count, middle) if split <= 0
                    else ChunkMap(left.head, left.count + self.runs(middle[:split]), middle[split:]))
        return ChunkMap(left.head, left.count + self.runs(middle) + right.count, right.tail)

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if len(text) <= self.chunk_chars:
            return self.words(text)
        text = SPACE + text.replace(" ", SPACE)
        maps = (self.chunk_map(text[at:at + self.chunk_chars]) for at in range(0, len(text), self.chunk_chars))
        for whole in accumulate(maps, self.compose):
            pass
        return self.runs(whole.head) + whole.count + self.runs(whole.tail or "")


def _boundary(text: str) -> int:
    """First position of a space after another character, or -1."""
    start = len(text) - len(text.lstrip(SPACE))
    return text.find(SPACE, start)


def _last_boundary(text: str) -> int:
    """Last position of a space after another character, or -1."""
    body = text.rstrip(SPACE)
    if not body:
        return -1
    if len(body) < len(text):
        return len(body)
    at = text.rfind(SPACE)
    return len(text[:at + 1].rstrip(SPACE)) or -1


@cache
def token_counter(model: bytes) -> TokenCounter:
    """The counter for a vocabulary file, kept for all tasks of a Python worker."""
    return TokenCounter(model)


def token_counts(docs: DataFrame, model: bytes | None = None, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: id, n_bytes, n_tokens, over_limit.

    One row per input row, repeated rows included; a null text counts as empty
    and has no tokens. Nothing is shuffled.
    """
    content = model or tokenizer_file("piece_bpe_32k.model")
    source = pick(docs, id=id_col, text=text_col)
    id_type = source.schema["id"].dataType.simpleString()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(content)
        for batch in batches:
            tokens = pa.array([counter(text) for text in strings(batch.column(1))], pa.int64())
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens, pc.greater(tokens, limit)],
                                             names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    return source.mapInArrow(counts, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
