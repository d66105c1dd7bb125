"""Token counts under a unigram vocabulary, shared between words with a common start.

A text's words (with the spaces before them) are segmented apart. The distinct words of a
batch, in sorted order, are the leaves of a trie visited depth first: the best segmentation of
a prefix is worked out once, at the trie's node, and serves every word below it. Each word's
end keeps its token count, and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import re
from os.path import commonprefix

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from creditmart.llm.texts import kept_in_worker, map_texts

#: Words with the spaces before them, and line ends, which no piece of a vocabulary spans.
WORD = re.compile(r"\n| *[^ \n]+| +")
#: A character outside the vocabulary scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers.
REMEMBERED = 500_000


class UnigramCounter:
    """Counts tokens of words for a vocabulary of pieces with log-probabilities.

    Characters outside the vocabulary count one token for each of their UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Work out the counts of new words, walking their trie depth first."""
        best, tokens = [0.0], [0]  # for each prefix of the present word: score and token count
        before = ""
        get, longest = self.scores.get, self.longest
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                last = word[end - 1]
                if last not in self.scores and best[end - 1] + self.unknown > top:
                    top = best[end - 1] + self.unknown
                    count = tokens[end - 1] + len(last.encode("utf-8", "replace"))
                best.append(top)
                tokens.append(count)
            self.known[word] = tokens[-1]
            before = word

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        words = [WORD.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*words).difference(self.known))
        return [len(own) for own in words], [sum(map(self.known.__getitem__, own)) for own in words]


def load_counter(path: str) -> UnigramCounter:
    """A counter for the pieces of a sentencepiece file.

    Its pieces are listed from the most frequent down, so by Zipf's law the logarithm of the
    place gives their log-probability.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return UnigramCounter({model.id_to_piece(i).replace("▁", " "): -math.log(2 + at) for at, i in enumerate(pieces)})


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to each document.

    Null and empty texts have none. ``model_path`` must be readable on every executor.
    """

    def count(texts: list[str | None]) -> tuple[list[int], list[int]]:
        return kept_in_worker((UnigramCounter, model_path), lambda: load_counter(model_path)).count(texts)

    return map_texts(docs, count, "n_words long, n_tokens long", text, keep)
