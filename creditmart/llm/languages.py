"""Language identification learned from labelled documents.

A text is described by the TF-IDF weights of its character n-grams (one to three letters,
words marked off by spaces). A sparse multinomial logistic regression is fitted by
follow-the-regularised-leader updates with an elastic-net penalty, and a temperature set on
held-back rows turns its scores into probabilities. The model is a small table of weights;
every task scores its own documents with it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.texts import map_texts

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
RESULTS = "lang_pred string, score double"
#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 17
#: N-grams scored at a time.
STRETCH = 1 << 16


@dataclass
class FtrlSettings:
    """Learning rate, penalties and passes of the training, and the size of its sample.

    The sample holds about ``rows_per_language`` rows of each language, fewer if there are so many
    languages that it would exceed ``most_rows``.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 4
    rows_per_language: int = 600
    most_rows: int = 6000


@dataclass
class LanguageModel:
    """Languages and, for each n-gram bucket, one weight per language (times its IDF)."""

    languages: list[str]
    weights: np.ndarray = field(repr=False)
    bias: np.ndarray = field(repr=False)
    temperature: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        grams = ngrams(text)
        # A stretch at a time: a long text would need a weight for each n-gram and language at once.
        total = sum(self.weights[grams[at : at + STRETCH]].sum(axis=0, dtype=float) for at in range(0, len(grams), STRETCH))
        return _softmax((total / len(grams) * SCALE + self.bias) / self.temperature)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        found, scores = [], []
        for text in texts:
            if text is None or not self.languages or not LETTER.search(text):
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            p = self.probabilities(text)
            found.append(self.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return found, scores


#: Term frequencies are shares of a text's n-grams; this brings them near one.
SCALE = 30.0


def ngrams(text: str) -> np.ndarray:
    """Hash buckets of a text's character n-grams; anything but letters counts as a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = (codes >= 0xC0) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letters, codes, np.uint32(32))
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes = codes[keep]
    found, rolled = [], np.zeros(len(codes), np.uint32)
    for size in (1, 2, 3):
        rolled = rolled[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
        found.append((rolled * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(32 - 17))
    return np.concatenate(found)


def training_rows(labelled: DataFrame, text: str, lang: str, key: str, settings: FtrlSettings) -> DataFrame:
    """A repeatable sample of labelled texts, spread by a hash of the key and the text.

    Each language gets a share by its number of rows, so that about equally many are taken of
    each, and all of the rare ones. Rows are judged one by one: no language is gathered anywhere.
    """
    spark = labelled.sparkSession
    rows = labelled.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key).cast("string"), text).alias("spread")
    ).where("text is not null and lang is not null")
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(settings.most_rows).collect()
    wanted = min(settings.rows_per_language, settings.most_rows // max(len(counts), 1))
    shares = spark.createDataFrame([(r["lang"], wanted / r["count"]) for r in counts], "lang string, share double")
    # At most ``most_rows`` languages: the table is bounded by a setting.
    taken = rows.join(F.broadcast(shares), "lang")
    return taken.where((F.pmod("spread", F.lit(1 << 20)) + 0.5) / (1 << 20) < F.col("share")).select("text", "lang", "spread")


def _counted(texts: list[str | None]) -> tuple[list, list]:
    """Distinct n-gram buckets of each text and how often they occur, as bytes; none without a letter."""
    found = [np.unique(ngrams(t), return_counts=True) if t and LETTER.search(t) else None for t in texts]
    return (
        [x and x[0].astype("<u4").tobytes() for x in found],
        [x and x[1].astype("<u4").tobytes() for x in found],
    )


def fit(rows: Iterable[tuple[str, str]], settings: FtrlSettings | None = None) -> LanguageModel:
    """Train on (text, language) rows; see ``fit_counts``."""
    texts, languages = zip(*rows, strict=True) if rows else ((), ())
    return fit_counts(list(zip(*_counted(list(texts)), languages, strict=True)), settings)


def fit_counts(rows: list[tuple[bytes, bytes, str]], settings: FtrlSettings | None = None) -> LanguageModel:
    """Train on rows of n-gram buckets, their counts and a language.

    Every fifth row is held back to set the temperature. Rows without a letter are left out. No
    usable row gives a model without languages, which answers ``und`` for every text.
    """
    settings = settings or FtrlSettings()
    rows = [r for r in rows if r[0]]
    languages = sorted({lang for *_, lang in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    vectors = [(np.frombuffer(b, "<u4"), np.frombuffer(n, "<u4")) for b, n, _ in rows]
    wanted = [number[lang] for *_, lang in rows]
    frequency = np.zeros(BUCKETS)
    for buckets, _ in vectors:
        frequency[buckets] += 1
    idf = np.log((1 + len(rows)) / (1 + frequency)) + 1
    examples = [(b, SCALE * n / n.sum() * idf[b], y) for (b, n), y in zip(vectors, wanted, strict=True)]
    held = examples[::5] if len(examples) >= 50 else []
    learned = [x for i, x in enumerate(examples) if i % 5] if held else examples

    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))
    order = np.random.default_rng(7)
    for _ in range(settings.passes if len(languages) > 1 else 0):
        for i in order.permutation(len(learned)):
            _update(z, n, *learned[i], settings)
    w = _weights(z, n, settings)
    model = LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1])
    if held:
        scores = np.array([x @ w[b] + w[-1] for b, x, _ in held])
        right = np.array([y for *_, y in held])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))
    return model


def _update(z, n, buckets, values, label, s: FtrlSettings) -> None:
    """One follow-the-regularised-leader step on one document; the last row is the bias."""
    at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)[:, None]
    w = _weights(z[at], n[at], s)
    error = _softmax((x * w).sum(axis=0))
    error[label] -= 1
    g = x * error
    grown = n[at] + g * g
    z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / s.alpha * w
    n[at] = grown


def _weights(z: np.ndarray, n: np.ndarray, s: FtrlSettings) -> np.ndarray:
    """Weights that minimise the linearised loss with L1 and L2 penalties."""
    shrunk = np.sign(z) * s.l1 - z
    return np.where(np.abs(z) <= s.l1, 0.0, shrunk / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", settings: FtrlSettings | None = None
) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled documents (see ``FtrlSettings``)."""
    settings = settings or FtrlSettings()
    sample = training_rows(labelled, text, lang, key, settings)
    # The texts are counted where they lie; counts are no longer than the number of buckets.
    rows = map_texts(sample, _counted, "buckets binary, counts binary", keep=["lang", "spread"]).collect()
    rows.sort(key=lambda r: (r.spread, r.lang))
    return fit_counts([(r.buckets, r.counts, r.lang) for r in rows], settings)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each document.

    Null texts and texts without a letter get ``und`` and 0. Only the text is looked at, so
    equal texts get equal answers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets
    return map_texts(docs, lambda texts: sent.value.predict(texts), RESULTS, text, keep)
