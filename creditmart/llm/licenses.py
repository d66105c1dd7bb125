"""Licence notices in texts, found through a positional index of rare words.

Each known notice has a wording and a mandatory phrase within it. Word frequencies over the
whole corpus tell which word of each phrase is rarest; only where that word stands is a
notice lined up with the text. The phrase must then stand there word for word, and the rest
of the notice is scored by the rarity of its words found at the same relative positions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.texts import map_texts

#: Label, mandatory phrase, and usual wording of licence notices (words in lower case).
NOTICES = [
    ("agpl", "affero general public license", "licensed under the gnu affero general public license version 3"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("apache", "may not use this file except in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("artistic", "artistic license", "released under the artistic license 2 0"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsl", "boost software license", "distributed under the boost software license version 1 0"),
    ("cc-by", "cc by", "licensed under cc by 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("isc", "isc license", "released under the isc license"),
    ("isc", "distribute this software for any purpose with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license", "licensed under the gnu lesser general public license version 3"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]
#: Phrases whose places are counted one by one, with the labels they stand for.
COUNTED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

RESULTS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "notices array<struct<label: string, start: long, score: double>>, score double"
)
#: ASCII letters in lower case and digits stay, other ASCII characters part words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256)
)
Notice = tuple[str, str, str]


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class NoticeIndex:
    """For each anchor word, the notices it anchors; word weights for the scores."""

    anchors: dict[bytes, list[tuple[str, str, int, list[bytes], int, list[bytes]]]]
    idf: dict[bytes, float]

    def find(self, words: list[bytes]) -> list[tuple[str, str, int, float]]:
        """Label, phrase, first word and score of every notice whose phrase stands in the text."""
        found = []
        if self.anchors.keys().isdisjoint(words):
            return found
        for at, word in enumerate(words):
            for label, name, within, phrase, lead, wording in self.anchors.get(word, ()):
                start = at - within
                if start >= 0 and words[start : start + len(phrase)] == phrase:
                    found.append((label, name, start, self._score(words, start - lead, wording)))
        # A phrase that goes on, as "cc by" in "cc by nc", stands for the longer one alone.
        longer = {(start, name) for _, name, start, _ in found}
        return [
            x for x in found
            if x[1] in COUNTED or not any(s == x[2] and n.startswith(f"{x[1]} ") for s, n in longer)
        ]

    def _score(self, words: list[bytes], start: int, wording: list[bytes]) -> float:
        """Share of the wording's weight found at the same relative positions."""
        inside = range(max(0, -start), min(len(wording), len(words) - start))
        met = sum(self.idf[wording[i]] for i in inside if words[start + i] == wording[i])
        return met / sum(self.idf[w] for w in wording)


def build_index(frequency: dict[str, int], documents: int, notices: list[Notice] = NOTICES) -> NoticeIndex:
    """Index the notices under the rarest word of each phrase.

    ``frequency`` holds, for words of the notices, the number of documents with that word.
    """
    idf = {w: math.log((1 + documents) / (1 + frequency.get(w.decode(), 0))) + 1 for w in _vocabulary(notices)}
    anchors = defaultdict(list)
    for label, name, wording in notices:
        phrase, whole = name.encode().split(), wording.encode().split()
        lead = next(i for i in range(len(whole)) if whole[i : i + len(phrase)] == phrase)
        within = max(range(len(phrase)), key=lambda i: (idf[phrase[i]], phrase[i], -i))
        anchors[phrase[within]].append((label, name, within, phrase, lead, whole))
    return NoticeIndex(dict(anchors), idf)


def _vocabulary(notices: list[Notice]) -> set[bytes]:
    return {w for _, phrase, wording in notices for w in f"{phrase} {wording}".encode().split()}


def notice_word_frequency(docs: DataFrame, text: str = "text", notices: list[Notice] = NOTICES) -> DataFrame:
    """In how many documents each word of the notices occurs; the empty word counts them all."""
    vocabulary = _vocabulary(notices)

    def count(texts: list[str | None]) -> list[list]:
        seen = Counter({b"": len(texts)})
        for t in texts:
            seen.update(vocabulary.intersection(words_of(t)))
        rows = [(w.decode(), n) for w, n in seen.items()]
        return [[rows] + [[]] * (len(texts) - 1) if texts else []]

    counted = map_texts(docs, count, "found array<struct<word: string, n: long>>", text, keep=[])
    return counted.select(F.inline("found")).groupBy("word").agg(F.sum("n").alias("n"))


def scan_licenses(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, notices: list[Notice] = NOTICES
) -> DataFrame:
    """Add the licence notices found in each document.

    ``n_base`` counts the places of the phrases in ``COUNTED``, ``first_word`` and
    ``last_word`` are the smallest and largest of them (null if there are none), and
    ``notices`` lists every notice with its place and score. Label lists are distinct, sorted
    and joined by commas. Null and empty texts have no words and no notices.
    """
    rows = notice_word_frequency(docs, text, notices).collect()  # one row for each word of the notices
    frequency = {r.word: r.n for r in rows}
    index = build_index(frequency, frequency.pop("", 0), notices)

    def scan(texts: list[str | None]) -> list[tuple]:
        return list(zip(*(_scan(t, index) for t in texts), strict=True)) or [()] * 8

    return map_texts(docs, scan, RESULTS, text, keep)


def _scan(text: str | None, index: NoticeIndex) -> tuple:
    words = words_of(text)
    found = sorted(index.find(words), key=lambda x: (x[2], x[0], x[1]))
    places = [start for _, name, start, _ in found if name in COUNTED]
    base = {COUNTED[name] for _, name, _, _ in found if name in COUNTED}
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {label for label, *_ in found})),
        [{"label": label, "start": start, "score": score} for label, _, start, score in found],
        max((score for *_, score in found), default=0.0),
    )
