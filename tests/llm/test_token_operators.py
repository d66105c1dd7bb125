"""Tokenization, token files and packing, against the tokenizer libraries themselves."""

import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from creditmart.llm import byte_pairs, packing, token_store, word_pieces
from creditmart.llm.jobs import tokenizer_file
from creditmart.sources.workspace import run_folder

PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "É", "1", "23", "...", "aaaa", "the", " The", "日本", "\x1c", "\r\n", "́", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(3000)] + ["", "ab" * 2000, " " * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: null and repeated keys, null, empty and long texts, and a clashing column."""
    rows = [(7, "two rows"), (7, "with one key"), (None, "no key"), (2**60 + 1, None), (3, ""), (1, "long text " * 3000)]
    rows += [(100 + i, "word " * (i % 40)) for i in range(300)]
    return spark.createDataFrame([(k, t, 5) for k, t in rows], "doc_id long, text string, offset int")


def test_merge_replay_matches_tiktoken(texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_pairs.load_ranks(path).tokens)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert byte_pairs.encoder(path).encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_merges_out_of_rank_order():
    """A vocabulary where one merge opens a lower-ranked one beside it."""
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab"]
    pairs = np.array([[(257 << 32) | 99, 256], [(97 << 32) | 98, 257]])
    pairs = pairs[np.argsort(pairs[:, 0])]
    ranks = byte_pairs.Ranks(tokens, np.arange(256, dtype=np.int32), pairs[:, 0], pairs[:, 1].astype(np.int32))
    words = [b"abc", b"ababc", b"ab", b"c", b"abab"]
    assert byte_pairs.replay_merges(words, ranks) == [byte_pairs.merge_one(w, ranks).tobytes() for w in words]


def test_byte_pairs_round_trip(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    assert len(back) == docs.count() and all(bytes(r.decoded).decode() == (r.text or "") for r in back)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), path), path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_the_library(texts, name):
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    expected = [np.array(e.ids, np.uint32).tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert word_pieces.WordPieceEncoder(tokenizer_file(name)).encode_bytes(texts) == expected


def character_encoder():
    """A stand-in tokenizer, one id for each character; made here so that tasks can take it along."""
    return lambda texts: [np.array([ord(c) for c in t or ""], np.uint32).tobytes() for t in texts]


encode = character_encoder()


def test_token_store(spark, docs):
    folder = run_folder(spark, "test-store")
    token_store.write_store(docs, folder, encode, end_id=2, vocabulary=60_000)
    found = token_store.read_documents(token_store.find_documents(docs, folder), folder).orderBy("start").collect()
    expected = sorted(((r.doc_id, encode([r.text])[0] + b"\2\0\0\0") for r in docs.collect()), key=str)
    assert sorted(((r.doc_id, bytes(r.ids)) for r in found), key=str) == expected
    assert [r.start for r in found] == [0, *np.cumsum([len(r.ids) // 4 for r in found])[:-1]]
    keys = [r.doc_id for r in found]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])
    strangers = spark.createDataFrame([(5,), (6,)], "doc_id long")
    assert token_store.find_documents(strangers, folder).count() == 0


def test_empty_token_store(spark, docs):
    folder = run_folder(spark, "test-store")
    token_store.write_store(docs.limit(0), folder, encode, end_id=2, vocabulary=100_000)
    assert token_store.read_documents(token_store.find_documents(docs, folder), folder).count() == 0


def test_hash_is_minimal_and_perfect():
    draw = np.random.default_rng(1)
    h1, h2 = draw.integers(0, 2**63, (2, 20_000), np.uint64)
    slots = token_store.find_slots(h1, h2, *token_store.build_hash(h1, h2))
    assert sorted(slots) == list(range(20_000))


@pytest.mark.parametrize("vocabulary", [1 << 16, 1 << 17])
def test_packing(spark, docs, vocabulary):
    width = 2 if vocabulary == 1 << 16 else 4
    folder = run_folder(spark, "test-pieces")
    pieces = packing.write_pieces(docs, folder, encode, end_id=0, vocabulary=vocabulary, capacity=64)
    rows = packing.pack(pieces, f"{folder}-bases", capacity=64).collect()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0) and r.length == len(r.ids) // width
        by_sequence[r.sequence_id] = r.offset + r.length
    total = sum(len(r.text or "") + 1 for r in docs.collect())
    assert sum(by_sequence.values()) == total and max(by_sequence.values()) <= 64
    assert len(by_sequence) <= 1.05 * total / 64 + 1
    long = sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.piece)
    assert {r.length for r in long[1:]} == {64} and b"".join(bytes(r.ids) for r in long) == np.array([*map(ord, "long text " * 3000), 0], f"<u{width}").tobytes()
    empty = packing.write_pieces(docs.limit(0), f"{folder}-empty", encode, end_id=0, vocabulary=vocabulary)
    assert packing.pack(empty, f"{folder}-empty-bases").count() == 0


def test_slot_plans_hold_every_piece_once():
    draw = np.random.default_rng(4)
    for _ in range(30):
        histogram = {int(k): int(draw.integers(1, 50)) for k in draw.integers(1, 33, 12)}
        used = {}
        for s in packing.plan_slots(histogram, 32).itertuples():
            for rank in range(s.low, s.high):
                sequence, at = divmod(rank - s.low, s.per_sequence)
                used.setdefault(s.first_sequence + sequence, []).append((s.first_offset + at * s.length, s.length))
        assert sum(map(len, used.values())) == sum(histogram.values())
        for places in used.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 32
