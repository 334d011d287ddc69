"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the product
(binding) of its letters' vectors, each rotated by its place in the n-gram. The sum
(bundling) of a text's n-gram vectors is its profile, and the sum of the profiles of a
language's texts is that language's prototype. A text gets the language whose prototype
has the highest cosine with its profile.
(Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016.)
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.joins import look_up
from litmine.session import materialize

DIMENSIONS = 1024
NGRAM = 3
#: About so many texts of each language make its prototype; more don't sharpen it.
TEXTS_PER_LANGUAGE = 1000
#: N-gram vectors that a worker remembers before it starts anew.
CACHED_NGRAMS = 20_000
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(20_000)
def _letter_vectors(code: int, dimensions: int) -> np.ndarray:
    """A letter's random vector in every rotation that an n-gram needs."""
    vector = np.random.default_rng(code).integers(0, 2, dimensions).astype(np.float32) * 2 - 1
    return np.stack([np.roll(vector, place) for place in range(NGRAM)])


class NgramVectors:
    """A row of numbers for each n-gram: its vector, or its products with given vectors.

    Bundling is a sum, so a text's product with a prototype is the sum of its n-grams'
    products. Prediction needs no vector longer than the list of languages.
    """

    def __init__(self, dimensions: int = DIMENSIONS, against: np.ndarray | None = None):
        self.dimensions, self.against, self.is_letter = dimensions, against, _letters()
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.table = np.empty((256, self.dimensions if self.against is None else len(self.against)), np.float32)

    def vector(self, ngram: int) -> np.ndarray:
        """Letters bound in order; code points are packed in 21 bits each."""
        letters = [_letter_vectors(ngram >> 21 * place & 0x1FFFFF, self.dimensions)[place]
                   for place in range(NGRAM)]
        return np.prod(letters, axis=0)

    def _row(self, ngram: int) -> int:
        row = self.rows[ngram] = len(self.rows)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        vector = self.vector(ngram)
        self.table[row] = vector if self.against is None else self.against @ vector
        return row

    def bundle(self, text: str | None) -> np.ndarray | None:
        """Sum of the text's n-gram rows over the length of its profile; None without a letter.

        Case is ignored, and a run of other characters counts as one gap. N-gram vectors are
        as good as orthogonal, so the profile's length follows from the n-gram counts.
        """
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
        letter = self.is_letter[codes]
        if not letter.any():
            return None
        codes = np.where(letter, codes, 32).astype(np.int64)
        codes = codes[letter | np.concatenate([[True], letter[:-1]])]
        codes = np.concatenate([[32], codes, [32]])
        ngrams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        if len(self.rows) > CACHED_NGRAMS:
            self._forget()
        known = self.rows.get
        rows = [known(n, -1) for n in ngrams.tolist()]
        if -1 in rows:
            rows = [self._row(n) if row < 0 else row for n, row in zip(ngrams.tolist(), rows, strict=True)]
        counts = counts.astype(np.float32)
        return counts @ self.table[rows] / np.sqrt(self.dimensions * (counts @ counts))


def learn_prototypes(texts: DataFrame, dimensions: int = DIMENSIONS,
                     texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit prototype of each language in ``texts(key, text, lang)``.

    Takes about ``texts_per_language`` texts of each, chosen by a hash of their key. Every
    text counts alike, however long.
    """
    known = texts.where("lang is not null and text is not null")
    sizes = materialize(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts")), "languages")
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) * F.col("n_texts")
    chosen = look_up(known, sizes, "lang").where(draw < texts_per_language * (1 << 20))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = NgramVectors(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                profile = vectors.bundle(text)
                if profile is not None:
                    sums[lang] = sums.get(lang, 0) + profile
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)),
                 pa.array(np.asarray(total, np.float64))], names=["lang", "place", "value"])

    sums = (chosen.select("lang", "text").mapInArrow(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.round(F.sum("value"), 6).alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")))
    found = {row["lang"]: np.array([x["value"] for x in row["vector"]], np.float32) for row in sums.collect()}
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(found.items())}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` of every row's whole text.

    ``score`` is the cosine with the nearest prototype, 0 if negative. A text that is null or
    has no letter gets ``und`` and 0. Ties go to the first language by name.
    """
    names = sorted(prototypes)
    known = np.stack([prototypes[n] for n in names]) if names else None
    dimensions = 0 if known is None else known.shape[1]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = NgramVectors(dimensions, shared.value) if names else None
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(1).to_pylist():
                cosines = vectors.bundle(text) if vectors else None
                best = None if cosines is None else int(np.argmax(cosines))
                languages.append(UNKNOWN if best is None else names[best])
                scores.append(0.0 if best is None else min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a table folder, learned from four fifths of its labelled rows.

    ``held_out`` marks the fifth (by CRC-32 of the id's digits) that no prototype has seen.
    A row without an id is neither learned from nor counted as held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    prototypes = learn_prototypes(docs.where(fold != 0).select(F.col("doc_id").alias("key"), "text", "lang"))
    return predict_language(docs, prototypes).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
