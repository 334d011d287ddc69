"""Approximate nearest words with an inverted-file index on Spark.

Candidate vectors are normalised and clustered with MLlib k-means (about
sqrt(n) clusters, random initial centres and a few Lloyd iterations: the
clusters only need to be coarse, since probes cover several of them).  Each candidate lives in its nearest cluster; each query
probes its ``n_probe`` nearest centroids.  Query probes and candidates then
meet in a cogroup on the cluster id: each cluster scores its probing queries
against its members with one NumPy matrix product (exact cosines) and keeps
a local top-k per query.  Work per query is about
``n_probe / n_clusters`` of an exhaustive scan, and the centroid table is the
only broadcast (its size is fixed by the cluster count).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.functions.vectors import as_matrix, cosine_matrix, local_top_k


# Clusters that each query looks into, however many there are.
PROBES = 8


def _norm(v):
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))


def _unit(v):
    n = _norm(v)
    return F.transform(v, lambda x: x / n)


def approx_nearest(queries: DataFrame, candidates: DataFrame, k: int = 3,
                   n_clusters: int | None = None, n_probe: int = PROBES,
                   seed: int = 7, iterations: int = 5) -> DataFrame:
    """Up to k near candidates per query word with exact cosines (self excluded).

    ``queries`` and ``candidates`` are ``(word, vector array<double>)``.
    """
    spark = candidates.sparkSession
    n = candidates.count()
    c = n_clusters or max(1, int(round(math.sqrt(n))))
    unit = candidates.select("word", "vector", array_to_vector(_unit(F.col("vector"))).alias("u"))
    model = KMeans(k=c, seed=seed, maxIter=iterations, initMode="random", featuresCol="u",
                   predictionCol="cluster").fit(unit)
    centers = np.asarray([np.asarray(x, dtype=np.float64) for x in model.clusterCenters()])
    assigned = model.transform(unit).select("word", "vector", "cluster")
    bc = spark.sparkContext.broadcast(centers)
    schema = T.StructType([T.StructField("q", T.StringType()),
                           T.StructField("cluster", T.IntegerType()),
                           T.StructField("qv", T.ArrayType(T.DoubleType()))])

    def probes(batches):
        cm = bc.value
        for batch in batches:
            words = batch.column("word").to_pylist()
            if not words:
                continue
            vecs = batch.column("vector").to_pylist()
            q = np.asarray([np.asarray(v, dtype=np.float64) for v in vecs])
            scores = q @ cm.T
            m = min(n_probe, cm.shape[0])
            top = np.argsort(-scores, axis=1)[:, :m]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(words, dtype=object), m).tolist(), pa.string()),
                 pa.array(top.reshape(-1).astype(np.int32), pa.int32()),
                 pa.array([vecs[i] for i in range(len(words)) for _ in range(m)],
                          pa.list_(pa.float64()))], names=["q", "cluster", "qv"])

    q_probes = queries.select("word", "vector").mapInArrow(probes, schema)

    def per_cluster(qdf, cdf):
        rows = []
        if len(qdf) and len(cdf):
            q = as_matrix(list(qdf["qv"]))
            c = as_matrix(list(cdf["vector"]))
            q_norm = np.sqrt((q * q).sum(axis=1))
            rows = list(local_top_k(cosine_matrix(q, q_norm, c), list(qdf["q"]),
                                    list(cdf["word"]), k))
        return pd.DataFrame({
            "term": pd.Series([r[0] for r in rows], dtype=object),
            "neighbour": pd.Series([r[1] for r in rows], dtype=object),
            "cosine": pd.Series([r[2] for r in rows], dtype="float64")})

    out = T.StructType([T.StructField("term", T.StringType()),
                        T.StructField("neighbour", T.StringType()),
                        T.StructField("cosine", T.DoubleType())])
    near = (q_probes.groupBy("cluster")
            .cogroup(assigned.groupBy("cluster"))
            .applyInPandas(per_cluster, out))
    w = Window.partitionBy("term").orderBy(F.desc(F.round("cosine", 12)), F.asc("neighbour"))
    return (near.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("term", "neighbour", "rank", "cosine"))
