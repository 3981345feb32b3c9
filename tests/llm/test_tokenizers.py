"""Token counts, packing and byte-level BPE agree with the tokenizer libraries."""

import base64
import os
import random
import zlib

import numpy as np
import pytest

from tallykit.llm.byte_bpe import PATTERN, Codec, decode, encode
from tallykit.llm.common import tokenizer_file
from tallykit.llm.packing import IdEncoder, best_fit, cut, packed_documents
from tallykit.llm.token_counts import TokenCounter, token_counts

PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "日本", "▁", "\x1c", "\xa0", "'s", "12", "A", "...", "🙂", "the", "aaaa", "$$$",
         "\r\n", "<s>", "ing", ",", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Invented strings in which white space, signs and scripts meet in odd ways."""
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    return made + ["", "a" * 3000, "ab" * 2000, " " * 300, "\n" * 50 + "x", "word " * 3000]


@pytest.mark.parametrize("chunk_chars", [7, 1 << 16])
def test_transducer_counts_what_the_library_counts(texts, chunk_chars):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library, counter = SentencePieceProcessor(model_proto=model), TokenCounter(model, chunk_chars)
    assert [counter(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_states_stay_bounded_within_one_word():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library, counter = SentencePieceProcessor(model_proto=model), TokenCounter(model)
    transducer = counter.spaced.transducer
    transducer.max_states = 5_000
    word = base64.b64encode(random.Random(8).randbytes(1 << 18)).decode()  # like a file embedded in a text
    assert counter(word) == len(library.encode(word))
    assert len(transducer.states) <= 5_001 and len(transducer.reaches) <= 10_000


def test_byte_bpe_equals_rank_merging(texts):
    import tiktoken

    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = Codec(content)
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode_bytes(ids).decode() == text


def test_offsets_of_split_characters():
    codec = Codec(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = "x 🙂🙂 né"
    ids = codec.encode(text).tolist()
    ends = codec.offsets(ids)
    assert ends[-1] == len(text) and ends == sorted(ends)
    for n, end in enumerate(ends, 1):
        assert codec.decode_bytes(ids[:n]).decode(errors="ignore") == text[:end]


def test_packing_ids_equal_the_library(texts):
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_str(content.decode()), IdEncoder(content)
    for text in texts:
        assert np.frombuffer(encoder(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_cut_shortens_only_the_first_piece():
    assert cut(5, 4) == [(0, 1), (1, 4)]
    assert cut(8, 4) == [(0, 4), (4, 4)]
    assert cut(3, 4) == [(0, 3)]


def test_best_fit_takes_the_fullest_bin():
    opener, offset = best_fit(np.array([6, 5, 4, 5, 3]), 10)
    assert opener.tolist() == [0, 1, 0, 1, 4]
    assert offset.tolist() == [0, 0, 6, 5, 0]


def rows(spark, values, schema="doc_id long, text string"):
    return spark.createDataFrame(values, schema)


ODD = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "three"), (4, "long text " * 4000)]


def test_counts_of_odd_rows(spark):
    docs = rows(spark, [(*r, 9) for r in ODD], "doc_id long, text string, n_tokens int")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs).collect()}
    assert {(1, 0, 0, False), (2, 0, 0, False)} <= got and token_counts(docs).count() == len(ODD)
    assert token_counts(rows(spark, [])).count() == 0


def test_decoding_returns_the_text(spark):
    docs = rows(spark, ODD)
    found = decode(encode(docs, offsets=True)).collect()
    assert sorted(bytes(r.decoded).decode() for r in found) == sorted(text or "" for _, text in ODD)
    assert sorted(bytes(r.decoded) for r in encode(docs, decoded=True).collect()) == sorted(bytes(r.decoded) for r in found)
    assert decode(encode(rows(spark, []))).count() == 0


def test_packed_sequences_are_gapless_and_whole(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    values = ODD + [(i, "word " * rng.randint(1, 3000)) for i in range(10, 150)]
    packed = packed_documents(rows(spark, values), capacity=512).collect()
    bins: dict[int, list] = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert len(bins) <= 1.02 * sum(r.length for r in packed) / 512 + 1
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    for doc_id, text in values[6:20]:
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own] == [r.ids_crc32 for r in own]
    assert packed_documents(rows(spark, [])).count() == 0


def test_merge_rounds_keep_items_whole(spark):
    from tallykit.llm.packing import pack

    rng = random.Random(8)
    lengths = {key: rng.randint(1, 99) for key in range(3000)}
    packed = pack(rows(spark, list(lengths.items()), "key long, length long").repartition(4), 100, items_per_task=400).collect()
    assert sorted(r.key for r in packed) == sorted(lengths)
    bins: dict[int, list] = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append((r.offset, lengths[r.key]))
    assert all(sum(n for _, n in b) == max(o + n for o, n in b) <= 100 for b in bins.values())


def test_vocabulary_folder_can_be_given():
    assert tokenizer_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])
