"""Word embeddings: usable vectors, exact and approximate nearest words,
vocabulary expansion with neighbours.

Exact top-k is a map-side operation: the query vectors (vocabulary terms, or
a bounded block of model words) are broadcast after a size check, every
partition of candidate vectors computes cosines with NumPy and keeps only its
local top-k per query, and a final ranking per query merges those few rows.
Nothing pairs rows through a join, and the shuffle carries k rows per query
per partition.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.functions.vectors import as_matrix, top_k_in_blocks
from litmine.session import materialize

# Upper bound on broadcast query vectors (rows x dimensions x 8 bytes). Each Python worker holds its own copy.
QUERY_BYTES_LIMIT = 32 * 1024 * 1024

NEIGHBOURS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("neighbour", T.StringType()),
    T.StructField("cosine", T.DoubleType()),
])


def usable_vectors(word_vectors: DataFrame) -> DataFrame:
    """Words whose vector is not all zero, vectors as ``array<double>``."""
    return (word_vectors
            .where(F.exists("vector", lambda x: x != 0))
            .select("word", F.col("vector").cast("array<double>").alias("vector")))


def rank_top_k(rows: DataFrame, k: int) -> DataFrame:
    """Global top-k per query from local candidates (cosine desc, word asc)."""
    w = Window.partitionBy("term").orderBy(F.desc(F.round("cosine", 12)), F.asc("neighbour"))
    return (rows.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("term", "neighbour", "rank", "cosine"))


def top_k_block(queries_local, candidates: DataFrame, k: int) -> DataFrame:
    """Local top-k rows for a block of collected ``(word, vector)`` queries."""
    spark = candidates.sparkSession
    q_words = [r[0] for r in queries_local]
    q = as_matrix([r[1] for r in queries_local])
    q_norm = np.sqrt((q * q).sum(axis=1)) if len(q_words) else np.zeros(0)
    bc = spark.sparkContext.broadcast((q_words, q, q_norm))

    def per_batch(batches):
        words, qm, qn = bc.value
        for batch in batches:
            c_words = batch.column("word").to_pylist()
            c = as_matrix(batch.column("vector").to_pylist(), qm.shape[1] if len(qm) else 0)
            if len(words) == 0 or len(c_words) == 0:
                continue
            for out in top_k_in_blocks(qm, qn, c, words, c_words, k):
                t, n, s = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t, pa.string()), pa.array(n, pa.string()),
                     pa.array(s, pa.float64())], names=["term", "neighbour", "cosine"])

    return candidates.select("word", "vector").mapInArrow(per_batch, NEIGHBOURS)


def top_k_cosine(queries: DataFrame, candidates: DataFrame, k: int = 3,
                 bytes_limit: int = QUERY_BYTES_LIMIT) -> DataFrame:
    """Exact top-k candidates by cosine for each query word (self excluded).

    ``queries`` and ``candidates`` are ``(word, vector array<double>)``.  Ties
    go to the word first in ascending order.  Queries are broadcast in blocks
    whose size is checked against ``bytes_limit``; each block is one
    distributed pass over the candidates.
    """
    n_q = queries.count()
    dim = candidates.select(F.max(F.size("vector"))).first()[0] or 0
    per_block = max(1, int(bytes_limit // max(1, dim * 8)))
    n_blocks = max(1, -(-n_q // per_block))
    parts = []
    if n_blocks == 1:
        parts.append(top_k_block(queries.select("word", "vector").collect(), candidates, k))
    else:
        keyed = materialize(queries.select("word", "vector", F.pmod(F.xxhash64("word"), F.lit(n_blocks)).alias("_b")),
                            "queries")
        for b in range(n_blocks):
            block = keyed.where(F.col("_b") == b).select("word", "vector").collect()
            parts.append(top_k_block(block, candidates, k))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rank_top_k(rows, k)


def vocabulary_queries(vocab: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct single-word terms that have a usable vector, with that vector."""
    terms = (vocab.select(F.col("term").alias("word"))
             .where(F.col("word").isNotNull() & ~F.col("word").contains(" ")).distinct())
    return vectors.join(terms, "word", "left_semi")


def nearest_terms(vocab: DataFrame, word_vectors: DataFrame, k: int = 3) -> DataFrame:
    """The k nearest model words of every single-word vocabulary term."""
    vectors = usable_vectors(word_vectors)
    return top_k_cosine(vocabulary_queries(vocab, vectors), vectors, k)


def neighbour_graph(word_vectors: DataFrame, k: int = 3) -> DataFrame:
    """Exact k-nearest-neighbour graph over every usable model word."""
    vectors = usable_vectors(word_vectors)
    return top_k_cosine(vectors, vectors, k).withColumnRenamed("term", "word")


def terms_without_vectors(vocab: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Single-word entries the model cannot extend: reason 'missing' or 'zero'."""
    status = word_vectors.select(
        "word", F.when(F.exists("vector", lambda x: x != 0), F.lit(None))
        .otherwise(F.lit("zero")).alias("zero"))
    entries = vocab.where(F.col("term").isNotNull() & ~F.col("term").contains(" "))
    joined = entries.join(status, entries.term == status.word, "left")
    reason = F.when(F.col("word").isNull(), F.lit("missing")).otherwise(F.col("zero"))
    return (joined.select("kind", "term", F.col("term_pos").cast("int"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


LOWER_WORD = r"^\p{Ll}+$"


def expansion_additions(seeds: DataFrame, neighbours: DataFrame, threshold: float = 0.15,
                        keep: str = "below", already: DataFrame | None = None) -> DataFrame:
    """Neighbours to append per kind, in walk order, before positions are set.

    ``seeds`` is ``(kind, term, term_pos)``; ``neighbours`` is
    ``(term, neighbour, rank, cosine)``.  A neighbour qualifies when its cosine
    is below ``threshold`` (``keep='below'``) or at least it (``'above'``) and it
    is made only of lower-case letters.  Repeats within a kind keep their first
    place in (seed term_pos, rank) order; ``already`` (``kind, term``) lists
    words that may not be added again.  Returns ``(kind, term, seed_pos, rank)``.
    """
    passes = F.col("cosine") < threshold if keep == "below" else F.col("cosine") >= threshold
    cand = (seeds.select("kind", F.col("term"), F.col("term_pos").alias("seed_pos"))
            .join(neighbours, "term")
            .where(passes & F.col("neighbour").rlike(LOWER_WORD)))
    first = (cand.groupBy("kind", F.col("neighbour").alias("word"))
             .agg(F.min(F.struct("seed_pos", "rank")).alias("at")))
    if already is not None:
        first = first.join(already.select("kind", F.col("term").alias("word")),
                           ["kind", "word"], "left_anti")
    return first.select("kind", F.col("word").alias("term"), F.col("at.seed_pos").alias("seed_pos"),
                        F.col("at.rank").alias("rank"))


def append_after(base: DataFrame, additions: DataFrame, origin: str = "added") -> DataFrame:
    """Positions for additions, continuing after each kind's last base position."""
    offsets = base.groupBy("kind").agg((F.max("term_pos") + 1).alias("offset"))
    w = Window.partitionBy("kind").orderBy("seed_pos", "rank")
    return (additions.join(F.broadcast(offsets), "kind", "left")
            .select("kind", "term",
                    (F.coalesce("offset", F.lit(0)) + F.row_number().over(w) - 1).cast("int")
                    .alias("term_pos"),
                    F.lit(origin).alias("origin")))


def expand_vocabulary(vocab: DataFrame, neighbours: DataFrame, threshold: float = 0.15,
                      keep: str = "below") -> DataFrame:
    """Seeds unchanged (origin 'seed') followed by their qualifying neighbours ('added')."""
    seeds = vocab.select("kind", "term", F.col("term_pos").cast("int"))
    added = append_after(seeds, expansion_additions(seeds, neighbours, threshold, keep))
    return seeds.withColumn("origin", F.lit("seed")).unionByName(added)


def expand_in_hops(seeds: DataFrame, graph: DataFrame, threshold: float = 0.15,
                   max_hops: int | None = None, store=None) -> DataFrame:
    """Repeated expansion as a breadth-first search over qualifying neighbour edges.

    ``seeds`` is ``(kind, term, term_pos)``; ``graph`` is ``(term, neighbour,
    rank, cosine)`` for every usable model word.  An edge qualifies when its
    cosine is at least ``threshold`` and the neighbour is made of lower-case
    letters.  The words a hop adds to a kind are those at distance ``hop``
    (at least 1) from the kind's seeds; seeds themselves are not excluded.
    Seeds with a space have no neighbours.  The search ends with the first hop
    that adds nothing, or after ``max_hops`` if given.
    Each added word carries a path key (seed position, then the ranks along
    the first path in walk order); ordering a hop by that key is the walk
    order, so positions are assigned once at the end, continuing after each
    kind's last seed.  ``store`` writes each hop and reads it back (cutting
    the lineage); returns ``(kind, term, term_pos, hop)`` for seeds (hop 0)
    and additions.
    """
    edges = (graph.where((F.col("cosine") >= threshold) & F.col("neighbour").rlike(LOWER_WORD))
             .select(F.col("term").alias("word"), "neighbour", "rank"))
    if store is not None:
        edges = store(edges)
    frontier = (seeds.where(~F.col("term").contains(" "))
                .select("kind", F.col("term").alias("word"),
                        F.array(F.col("term_pos").cast("int")).alias("key")))
    layers, visited = [], None
    for hop in itertools.count(1) if max_hops is None else range(1, max_hops + 1):
        step = (frontier.join(edges, "word")
                .select("kind", F.col("neighbour").alias("word"),
                        F.concat("key", F.array(F.col("rank").cast("int"))).alias("key"))
                .groupBy("kind", "word").agg(F.min("key").alias("key")))
        if visited is not None:
            step = step.join(visited, ["kind", "word"], "left_anti")
        step = step.withColumn("hop", F.lit(hop))
        if store is not None:
            step = store(step)
        if step.isEmpty():
            break
        layers.append(step)
        new = step.select("kind", "word")
        visited = new if visited is None else visited.unionByName(new)
        frontier = step.select("kind", "word", "key")
    base = seeds.select("kind", "term", F.col("term_pos").cast("int"), F.lit(0).alias("hop"))
    if not layers:
        return base
    added = layers[0]
    for layer in layers[1:]:
        added = added.unionByName(layer)
    offsets = seeds.groupBy("kind").agg((F.max("term_pos") + 1).alias("offset"))
    w = Window.partitionBy("kind").orderBy("hop", "key")
    placed = (added.join(F.broadcast(offsets), "kind", "left")
              .select("kind", F.col("word").alias("term"),
                      (F.coalesce("offset", F.lit(0)) + F.row_number().over(w) - 1)
                      .cast("int").alias("term_pos"), "hop"))
    return base.unionByName(placed)
