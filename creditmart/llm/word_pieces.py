"""Encoding with tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

from array import array

from tokenizers import Tokenizer

from creditmart.llm.chunks import REMEMBERED, ChunkEncoder
from creditmart.llm.texts import Remembered, kept_in_worker


class WordPieceEncoder(ChunkEncoder):
    """Encodes texts with the library's normalizer, splitter and model, each distinct chunk once.

    Strings that look like special tokens are ordinary text, and none are added.
    """

    def __init__(self, path: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.vocabulary = tokenizer.get_vocab_size()
        self.known = Remembered(self._chunk, REMEMBERED)

    def _chunk(self, chunk: str) -> bytes:
        # A comma or full stop after a letter or digit always stands apart.
        if chunk[-1:] in (",", ".") and chunk[-2:-1].isalnum():
            return self.known[chunk[:-1]] + self.known[chunk[-1]]
        words = self.split(self.normalize(chunk))
        return array("I", [token.id for word, _ in words for token in self.tokenize(word)]).tobytes()


def encoder(path: str) -> WordPieceEncoder:
    """The encoder of a tokenizer file, kept between tasks."""
    return kept_in_worker((WordPieceEncoder, path), lambda: WordPieceEncoder(path))
