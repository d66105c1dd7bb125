"""Quality rules built on repetition: how much of a text sits in repeated passages.

Within each document, rolling hashes of word windows of several lengths find passages that
occur more than once. The share of characters inside such passages, and inside repeated
lines, decides with a few size and symbol rules whether the document is kept.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from creditmart.llm.texts import WORD, map_texts

#: Largest share of characters in later copies of a window, by window length in words. A text
#: half made of paragraphs that each occur twice has 0.25.
REPEATED_SHARE = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of characters in lines that equal an earlier line.
REPEATED_LINE_SHARE = 0.2
#: An opening line of at most so many words may return once, whatever its share of a short page.
OPENING_WORDS = 15
#: Most symbols for each word: more are markup debris or tables, not prose.
SYMBOLS_PER_WORD = 0.2
#: Fewest words of a document, and the largest percentage of words in repeated 3-word windows.
LEAST_WORDS, REPEATED_WORDS_PERCENT = 50, 50
SYMBOLS = "#*$%&|<>"

RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_share double, repeated_line_share double, base_failed boolean, kept boolean"
)


def measure_repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add repetition measures and the verdict ``kept`` to each document.

    ``repeated_share`` is the largest share over the window lengths: characters of words in
    windows seen earlier in the same text, over all characters of words.
    Null, empty and blank texts have no words and are not kept. Rows are judged one by one,
    so repeated rows get equal results and an empty table gives an empty one.
    """
    return map_texts(docs, _measure_batch, RESULTS, text, keep)


def _measure_batch(texts: list[str | None]) -> list[tuple]:
    return list(zip(*map(measure, texts), strict=True)) or [()] * 9


def measure(text: str | None) -> tuple:
    """The measures of one text, in the order of ``RESULTS``."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    chars = int(lengths.sum())
    symbols = sum(map(text.count, SYMBOLS))
    dup_lines, dup_line_chars, opening = _repeated_lines(text)
    repeat_words, shares = _repeated_windows(words, lengths)
    failed = n < LEAST_WORDS or 100 * repeat_words > REPEATED_WORDS_PERCENT * n
    share = max(shares.values(), default=0) / max(chars, 1)
    line_share = dup_line_chars / max(chars, 1)
    kept = (
        not failed
        and symbols <= SYMBOLS_PER_WORD * n
        and dup_line_chars <= max(REPEATED_LINE_SHARE * chars, opening)
        and all(found <= max(REPEATED_SHARE[k] * chars, opening) for k, found in shares.items())
    )
    return n, chars, symbols, dup_lines, repeat_words, share, line_share, failed, kept


def _repeated_lines(text: str) -> tuple[int, int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words.

    Last come the characters of the opening line, if it is short and returns; 0 otherwise.
    """
    if "\n" not in text:
        return 0, 0, 0
    seen: set[str] = set()
    count = chars = opening = 0
    lines = text.split("\n")
    for line in lines:
        if line in seen:
            found = WORD.findall(line)
            size = sum(map(len, found))
            count += bool(found)
            chars += size
            if line == lines[0] and len(found) <= OPENING_WORDS:
                opening = size
        seen.add(line)
    return count, chars, opening


def _repeated_windows(words: list[str], lengths: np.ndarray) -> tuple[int, dict[int, int]]:
    """Words in 3-word windows found twice or more; by length, characters in later copies."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    codes = _mix(np.fromiter(map(number.__getitem__, words), np.uint64, len(words)))
    if len(number) == len(words):  # no word occurs twice, so no window does
        return 0, {}
    rolled, covered, shares = codes, 0, {}
    for size in range(2, max(REPEATED_SHARE) + 1):
        if len(words) < size:
            break
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        if size != 3 and size not in REPEATED_SHARE:
            continue
        _, first, which, counts = np.unique(rolled, return_index=True, return_inverse=True, return_counts=True)
        if len(first) == len(rolled):  # longer windows can't repeat either
            break
        if size == 3:
            covered = int(_inside(counts[which] > 1, size).sum())
        if size in REPEATED_SHARE:
            later = first[which] != np.arange(len(rolled))
            shares[size] = int(lengths[_inside(later, size)].sum())
    return covered, shares


def _inside(windows: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a marked window; ``windows`` marks them by first word."""
    steps = np.zeros(len(windows) + size, np.int64)
    steps[: len(windows)] += windows
    steps[size:] -= windows
    return np.cumsum(steps)[:-1] > 0


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread small numbers over 64 bits, one to one."""
    x = (x + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))
