"""Neighbours are scored in blocks."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from litmine.functions.vectors import top_k_in_blocks
from litmine.operators import embeddings as E


def test_neighbours_are_scored_in_blocks_of_queries():
    rng = np.random.default_rng(3)
    q, c = rng.normal(size=(20_000, 4)), rng.normal(size=(2_000, 4))
    words, others = [f"q{i}" for i in range(len(q))], [f"c{i}" for i in range(len(c))]
    norms = np.sqrt((q * q).sum(axis=1))
    tracemalloc.start()
    found = [row for out in top_k_in_blocks(q, norms, c, words, others, 1) for row in out]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20  # all cosines at once take 320 MB
    assert [w for w, _, _ in found] == words
    best = (q[:50] @ c.T / np.linalg.norm(c, axis=1)).argmax(axis=1)
    assert [w for _, w, _ in found[:50]] == [others[i] for i in best]


def test_workers_get_query_vectors_in_bounded_blocks(spark, monkeypatch):
    vectors = spark.range(50_000).select(
        F.concat(F.lit("w"), "id").alias("word"), F.array_repeat(F.col("id") + 1.0, 100).alias("vector"))
    blocks = []

    def note(queries, candidates, k):
        blocks.append([row["word"] for row in queries])
        return spark.createDataFrame([], E.NEIGHBOURS)

    monkeypatch.setattr(E, "top_k_block", note)
    E.top_k_cosine(vectors, vectors, 1)
    assert sorted(word for block in blocks for word in block) == sorted(f"w{i}" for i in range(50_000))
    assert max(map(len, blocks)) * 100 * 8 < 36 << 20  # all vectors take 40 MB
