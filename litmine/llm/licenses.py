"""License notices in documents: named licenses, and blocks that hold a known notice.

Two searches share one reading of each text. The plain one finds the places where the name
of a license stands word by word. The other is an exact set-similarity join of text blocks
with license notices: a block matches a notice when it holds at least ``CONTAINED`` of the
notice's distinct words. Notice words are ordered by how many documents hold them, rarest
first. A matching block must hold one of a notice's first few (prefix filter), enough words
in all (length filter), and enough words from the first shared one on (positional filter).
Only the few blocks that pass are counted out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.words import words_of

#: Names of licenses, and the label that each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of widespread license notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                    "International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                    "International License"),
]

#: Share of a notice's distinct words that a block must hold.
CONTAINED = 0.9


class Notice(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # distinct, rarest in the corpus first
    needed: int               # how many of them a block must hold
    span: int                 # words of a block: as many as the notice, and those it may miss
    telling: frozenset[bytes]  # words that a block must hold, as another license's notice lacks only these
    within: frozenset[str]    # texts of longer notices that hold all its words
    text: str


def order_notices(notices: list[tuple[str, str]], document_counts: dict[bytes, int],
                  contained: float = CONTAINED) -> list[Notice]:
    """Notices with their words in the corpus-wide order, rarest first."""
    found, sets = [], [(label, text, frozenset(words_of(text))) for label, text in notices]
    for label, text, own in sets:
        others = [(other, words) for name, other, words in sets if name != label]
        telling = frozenset(w for _, words in others if len(own & words) >= contained * len(own) for w in own - words)
        words = sorted(set(words_of(text)), key=lambda w: (document_counts.get(w, 0), w))
        found.append(Notice(label, tuple(words), math.ceil(contained * len(words) - 1e-9),
                            int(len(words_of(text)) / contained + 1e-9), telling,
                            frozenset(other for other, words in others if own < words), text))
    return found


class NoticeIndex:
    """Notices by the words of their prefixes, to be joined with the blocks of a text.

    A block is any stretch of ``span`` words, so a notice is found wherever its lines break.
    """

    def __init__(self, notices: list[Notice]):
        self.by_word: dict[bytes, list[tuple[int, Notice]]] = {}
        for notice in notices:
            for place, word in enumerate(notice.words[:len(notice.words) - notice.needed + 1]):
                self.by_word.setdefault(word, []).append((place, notice))
        self.prefix_words = frozenset(self.by_word)

    @staticmethod
    def _shared(notice: Notice, place: int, block: frozenset[bytes]) -> int:
        """Notice words in a block, 0 where too few are possible or a rarer one leads to it."""
        if (len(block) < notice.needed or len(notice.words) - place < notice.needed
                or not block.isdisjoint(notice.words[:place]) or not notice.telling <= block):
            return 0
        return len(block.intersection(notice.words))

    def labels(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices in a text, each with its highest containment.

        A notice that is only part of a longer one, such as the same license with further terms, does not count there.
        """
        if self.prefix_words.isdisjoint(words):
            return {}
        found: dict[str, list[tuple[int, int, int, Notice]]] = {}
        for at, word in enumerate(words):
            for place, notice in self.by_word.get(word, ()):
                shared, start = max((self._shared(notice, place, frozenset(words[start:start + notice.span])), start)
                                    for start in range(max(0, at - notice.span + 1), at + 1))
                if shared >= notice.needed:
                    held = [i for i in range(start, min(start + notice.span, len(words))) if words[i] in notice.words]
                    found.setdefault(notice.text, []).append((shared, held[0], held[-1], notice))
        labels: dict[str, float] = {}
        for shared, first, last, notice in (match for matches in found.values() for match in matches):
            if not any(start <= last and first <= end for longer in notice.within
                       for _, start, end, _ in found.get(longer, ())):
                labels[notice.label] = max(shared / len(notice.words), labels.get(notice.label, 0.0))
        return labels


def phrase_places(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """Start and label of every place where the words of a phrase follow one another."""
    last = {phrase[-1] for phrase in phrases}
    if last.isdisjoint(words):
        return []
    ends = [at for at, word in enumerate(words) if word in last]
    return [(at + 1 - len(phrase), label) for at in ends for phrase, label in phrases.items()
            if at + 1 >= len(phrase) and tuple(words[at + 1 - len(phrase):at + 1]) == phrase]


def notice_word_counts(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many rows each notice word stands; at most one number per notice word comes back."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            names=["word", "n"])

    totals = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"].encode(): row["n"] for row in totals.collect()}


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", contained: float = CONTAINED) -> DataFrame:
    """License names and notices in every row's whole text.

    Returns ``id, n_words, n_base`` (places that name a license), ``first_word`` and
    ``last_word`` (where the first and last of them start, null without any),
    ``base_labels`` and ``labels`` (with those of matching notices; sorted, comma-joined,
    empty without any) and ``score`` (1 for a named license, else the highest share of a
    notice that a block holds, else 0). Null and empty texts have no words. Repeated rows
    are scanned alike; other input columns are ignored.
    """
    phrases = {tuple(words_of(phrase)): label for phrase, label in PHRASES.items()}
    vocabulary = frozenset(w for _, text in notices for w in words_of(text))
    counts = notice_word_counts(docs.select(text_col), vocabulary)
    index = NoticeIndex(order_notices(notices, counts, contained))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                places = phrase_places(words, phrases)
                noticed = index.labels(words)
                named = {label for _, label in places}
                starts = [start for start, _ in places]
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(named)), ",".join(sorted(named | set(noticed))),
                             1.0 if named else max(noticed.values(), default=0.0)))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                names=["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
    return found.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document of a table folder."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
