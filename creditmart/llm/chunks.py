"""Encoding of texts chunk by chunk, remembering the ids of chunks met before."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

#: Places where word-level tokenizers always split: before a lone space or line end between
#: other characters. Wider white space is left whole.
LONE_SPACE = re.compile(r"(?<=\S)(?=[ \n]\S)")
WIDE_SPACE = ("  ", "\n\n", " \n", "\n ")
OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Chunks whose ids a task remembers, and characters it encodes at a time.
REMEMBERED, CHARS_AT_ONCE = 250_000, 4_000_000


def chunks_of(text: str | None) -> list[str]:
    """Cut a text into chunks that are tokenized apart: words with the space before them."""
    if not text:
        return []
    if any(wide in text for wide in WIDE_SPACE) or OTHER_SPACE.search(text):
        return LONE_SPACE.split(text)
    chunks: list[str] = []
    for line in text.split("\n"):
        first, *rest = line.split(" ")
        chunks.append(f"\n{first}" if chunks else first)
        chunks += [f" {word}" for word in rest]
    return chunks


class ChunkEncoder:
    """Turns texts into ids, looking each chunk up among those it knows."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that the chunks of some texts can be looked up."""

    def encode_bytes(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers; null and empty texts have none."""
        done: list[bytes] = []
        at = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= CHARS_AT_ONCE or i == len(texts) - 1:
                chunks = [chunks_of(t) for t in texts[at : i + 1]]
                self.learn(chunks)
                done += [b"".join(map(self.known.__getitem__, own)) for own in chunks]
                at, size = i + 1, 0
        return done

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text as an Arrow list."""
        ids = self.encode_bytes(texts)
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(offsets), values)
