"""Byte-level BPE encoding by replaying merges over many texts at once, and decoding.

The distinct words of a batch of texts are laid out as one long row of symbols. An inverted
index leads from each pair of neighbouring symbols to its places in all words. Merges are
applied in rank order: one step joins all places of a pair and looks only at the neighbours
of the joined symbols for new pairs. Texts then take the finished ids of their words.
"""

from __future__ import annotations

import base64
import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.chunks import REMEMBERED, ChunkEncoder
from creditmart.llm.texts import kept_in_worker, map_column, map_texts

#: How texts are split before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Ranks(NamedTuple):
    """A rank file: token bytes by id, and the pairs that merge, sorted by key."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids that pairs of ids merge into; -1 where a pair doesn't merge."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], -1)


def load_ranks(path: str) -> Ranks:
    """Read a file of base64 tokens and ranks; the rank of a token is its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs = []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append(((left << 32) | right, rank))
    keys, ids = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return Ranks(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), keys, ids.astype(np.int32))


def replay_merges(words: list[bytes], ranks: Ranks) -> list[bytes]:
    """Ids of each word as 32-bit integers, all words merged together in rank order."""
    if not words:
        return []
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(sizes + 1, out=starts[1:])  # one separator follows each word
    ids = np.full(starts[-1] + 1, -1, np.int32)
    inside = np.ones(len(ids), bool)
    inside[starts[1:] - 1] = inside[-1] = False
    ids[inside] = ranks.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    after = np.arange(1, len(ids) + 1, dtype=np.int64)
    before = np.arange(-1, len(ids) - 1, dtype=np.int64)

    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []
    early: list[np.ndarray] = []

    def enter(at: np.ndarray, merged: np.ndarray) -> None:
        """File places under the rank that their pair merges at."""
        order = np.argsort(merged, kind="stable")
        at, merged = at[order], merged[order]
        cuts = np.flatnonzero(np.diff(merged)) + 1
        for rank, group in zip(merged[np.r_[0, cuts]].tolist(), np.split(at, cuts), strict=True):
            if rank not in places:
                places[rank] = []
                heapq.heappush(queue, rank)
            places[rank].append(group)

    merged = ranks.merged(ids[:-1], ids[1:])
    if (first := np.flatnonzero(merged >= 0)).size:
        enter(first, merged[first])
    while queue:
        rank = heapq.heappop(queue)
        groups = places.pop(rank)
        at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
        at = at[ids[at] >= 0]
        right = after[at]
        keep = ranks.merged(ids[at], ids[right]) == rank  # places taken by other merges have gone
        at = _apart(at[keep], right[keep])
        if not at.size:
            continue
        right = after[at]
        ids[at], ids[right] = rank, -2
        beyond = after[right]
        after[at], before[beyond] = beyond, at
        new = np.concatenate([before[at], at])
        new = new[new >= 0]
        merged = ranks.merged(ids[new], ids[after[new]])
        if (good := merged >= 0).any():
            new, merged = new[good], merged[good]
            if (merged < rank).any():  # out of rank order: such words are merged one by one
                early.append(new[merged < rank])
            enter(new, merged)
    ends = 4 * np.cumsum(ids >= 0)[starts[1:] - 1]
    whole = ids[ids >= 0].tobytes()
    done = [whole[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
    for word in np.unique(np.searchsorted(starts, np.concatenate(early), side="right") - 1) if early else ():
        done[word] = merge_one(words[word], ranks).tobytes()
    return done


def _apart(at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of overlapping places, as in a run of one letter, every second one from the left."""
    follows = np.zeros(len(at), bool)
    follows[1:] = right[:-1] == at[1:]
    if not follows.any():
        return at
    number = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(follows, 0, number))
    return at[(number - run_start) % 2 == 0]


def merge_one(word: bytes, ranks: Ranks) -> np.ndarray:
    """Merge a single word, always taking the lowest rank and the leftmost place."""
    ids = ranks.byte_ids[np.frombuffer(word, np.uint8)]
    while len(ids) > 1:
        merged = ranks.merged(ids[:-1], ids[1:])
        found = np.where(merged < 0, np.iinfo(np.int32).max, merged)
        at = int(found.argmin())
        if merged[at] < 0:
            break
        ids = np.concatenate([ids[:at], merged[at : at + 1], ids[at + 2 :]])
    return ids


class BytePairEncoder(ChunkEncoder):
    """Encodes texts with a rank file."""

    def __init__(self, path: str):
        super().__init__()
        self.ranks = load_ranks(path)
        self.pattern = regex.compile(SPLIT_PATTERN)

    def learn(self, texts: list[list[str]]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        chunks = list(set().union(*texts).difference(self.known))
        split = self.pattern.findall
        pieces = [split(chunk) for chunk in chunks]
        words = list(set().union(*pieces))
        merged = dict(zip(words, replay_merges([w.encode("utf-8", "replace") for w in words], self.ranks), strict=True))
        self.known.update((chunk, b"".join(map(merged.__getitem__, own))) for chunk, own in zip(chunks, pieces, strict=True))


    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null lists stand for none."""
        lists = lists.fill_null([])
        parts = pa.array(self.ranks.tokens, pa.binary()).take(lists.flatten())
        ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1, parts.offset * 4) if len(parts) else np.zeros(1, np.int32)
        offsets = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()] if len(lists) else ends
        joined = parts.buffers()[2] or pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.tobytes()), joined])


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, kept between tasks."""
    return kept_in_worker((BytePairEncoder, path), lambda: BytePairEncoder(path))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the tokens of each whole text, without special tokens.

    ``ranks_path`` must be readable on every executor. Null and empty texts have no ids.
    """
    return map_texts(docs, lambda texts: [encoder(ranks_path).encode(texts)], "ids array<int>", text, keep)


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that lists of ids stand for (no ids, or null: no bytes)."""
    return map_column(docs, lambda lists: [encoder(ranks_path).decode(lists)], "decoded binary", ids, keep)


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` and ``decoded``, as ``encode_texts`` and ``decode_ids`` do, in one pass.

    Each task then needs one Python worker instead of two.
    """

    def compute(texts: list[str | None]) -> list[pa.Array]:
        ids = encoder(ranks_path).encode(texts)
        return [ids, encoder(ranks_path).decode(ids)]

    return map_texts(docs, compute, "ids array<int>, decoded binary", text, keep)


def joined_ids(ids: str) -> F.Column:
    """Decimal ids joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>"), ",")
