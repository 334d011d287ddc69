"""Articles that discuss the same terms, by the cosine of their term weights.

A term weighs more the more often an article mentions it and the fewer articles do. Articles are
clustered by their weights, hashed into a fixed number of slots. Each article looks into the
clusters nearest to it, and scores are exact for every pair that meets there. Clusters have about
the same size at any scale, so the work for each article does not grow with their number. A large
cluster is cut into blocks, and each pair of blocks is scored in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.vectors import SCORE_DECIMALS, local_top_k
from litmine.operators.joins import look_up
from litmine.session import materialize

#: Slots that terms are hashed into for clustering. Scores use the terms themselves.
SLOTS = 256
#: Mean number of articles in a cluster, and clusters that each article looks into.
CLUSTER_SIZE, PROBES = 2000, 16
#: Largest number of articles on each side of one task, as a mean over the blocks of a cluster.
BLOCK = 2000


def term_weights(matches: DataFrame) -> DataFrame:
    """``doc_id, terms, weights``: each article's terms and their weights, scaled to length 1.

    ``matches`` has a row for each matching token and vocabulary entry. A weight is n * ln(N / d):
    n tokens of the article match the term, and d of the N articles with a match mention it.
    Articles in which every term weighs nothing are left out.
    """
    places = matches.select("doc_id", F.xxhash64("kind", "term").alias("term"), "para_idx", "sent_idx", "tok_idx").distinct()
    counts = materialize(places.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n")), "term_counts")
    total = counts.select("doc_id").distinct().count()
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    weighted = look_up(counts, spread, "term").select(
        "doc_id", "term", (F.col("n") * F.log(F.lit(float(total)) / F.col("n_docs"))).alias("weight")).where("weight > 0")
    lists = weighted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("all"))
    norm = F.sqrt(F.aggregate("all.weight", F.lit(0.0), lambda total, w: total + w * w))
    return lists.withColumn("norm", norm).select(
        "doc_id", F.col("all.term").alias("terms"), F.transform("all.weight", lambda w: w / F.col("norm")).alias("weights"))


def _hashed(terms: pa.ListArray, weights: pa.ListArray) -> np.ndarray:
    """One row of SLOTS numbers for each article."""
    owner = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    slots = np.zeros((len(terms), SLOTS))
    np.add.at(slots, (owner, terms.flatten().to_numpy() % SLOTS), weights.flatten().to_numpy())
    return slots


def _with_clusters(articles: DataFrame, n_clusters: int, probes: int) -> DataFrame:
    """``articles`` with the ``clusters`` nearest to each, its own first."""
    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _hashed(batch.column(0), batch.column(1))
            yield pa.RecordBatch.from_arrays([pa.array(list(slots), pa.list_(pa.float64()))], names=["slots"])

    slots = articles.select("terms", "weights").mapInArrow(hash_terms, "slots array<double>")
    vectors = materialize(slots, "hashed_terms").select(array_to_vector("slots").alias("features"))
    model = KMeans(k=n_clusters, seed=7, maxIter=5, initMode="random").fit(vectors)
    centres = np.array(model.clusterCenters())

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = (centres ** 2).sum(axis=1) - 2 * _hashed(batch.column(1), batch.column(2)) @ centres.T
            order = np.argsort(distance, axis=1, kind="stable")[:, :probes].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order), pa.list_(pa.int32()))],
                                             names=["doc_id", "terms", "weights", "clusters"])

    return articles.select("doc_id", "terms", "weights").mapInArrow(
        nearest, "doc_id string, terms array<long>, weights array<double>, clusters array<int>")


def _scores(asking: pa.Table, asked: pa.Table) -> np.ndarray:
    """Cosines of the articles of two tables, over a few thousand terms at a time."""
    sides = []
    for table in (asking, asked):
        terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
        owner = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
        sides.append((owner, terms.flatten().to_numpy(), weights.flatten().to_numpy()))
    common = np.intersect1d(sides[0][1], sides[1][1])
    scores = np.zeros((len(asking), len(asked)))
    for start in range(0, len(common), 2048):
        some = common[start:start + 2048]
        parts = []
        for table, (owner, term, weight) in zip((asking, asked), sides, strict=True):
            column = np.minimum(np.searchsorted(some, term), len(some) - 1)
            found = some[column] == term
            part = np.zeros((len(table), len(some)))
            part[owner[found], column[found]] = weight[found]
            parts.append(part)
        scores += parts[0] @ parts[1].T
    return scores


def most_similar(articles: DataFrame, k: int = 5, cluster_size: int = CLUSTER_SIZE, probes: int = PROBES) -> DataFrame:
    """``doc_id, rank, related_id, score``: up to ``k`` other articles that score above 0, the best first.

    ``articles`` is what ``term_weights`` returns. Up to ``probes * cluster_size`` articles, the search
    compares all of them. Beyond that it may miss some.
    """
    def compare(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].combine_chunks()
        asking, asked = rows.filter(asks), rows.filter(pc.invert(asks))
        found = [row for row in local_top_k(_scores(asking, asked), asking["doc_id"].to_pylist(),
                                            asked["doc_id"].to_pylist(), k) if row[2] > 0]
        columns = list(zip(*found, strict=True)) or [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()), strict=True)],
                        names=["doc_id", "related_id", "score"])

    articles = materialize(articles, "term_weights")
    total = articles.count()
    if total < 2:
        return articles.sparkSession.createDataFrame([], "doc_id string, rank int, related_id string, score double")
    n_clusters = max(2, -(-total // cluster_size))
    placed = materialize(_with_clusters(articles, n_clusters, probes), "clusters")
    visits = placed.select("doc_id", "terms", "weights", F.posexplode("clusters").alias("place", "cluster"))
    # At most one row for each cluster.
    blocks = visits.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_asking"),
                                           F.ceil(F.count_if(F.col("place") == 0) / BLOCK).alias("n_asked"))
    visits = look_up(visits, blocks, "cluster").where("n_asked > 0")
    columns = ["cluster", "asking", "asked", "asks", "doc_id", "terms", "weights"]

    def side(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("doc_id"), f"n_{own}"))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"n_{other}") - 1)))
                .withColumn("asks", F.lit(asks)).select(*columns))

    both = side(visits, "asking", "asked", True).unionByName(side(visits.where("place = 0"), "asked", "asking", False))
    near = both.groupBy("cluster", "asking", "asked").applyInArrow(compare, "doc_id string, related_id string, score double")
    best = Window.partitionBy("doc_id").orderBy(F.desc(F.round("score", SCORE_DECIMALS)), "related_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("doc_id", "rank", "related_id", "score"))
