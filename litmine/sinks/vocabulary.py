"""Vocabulary files: one JSON object with the lists chemicals, proteins, diseases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.operators.vocabulary import KINDS, LIST_OF_KIND, scan_vocabulary, vocabulary_object
from litmine.session import is_complete, publish

VOCABULARY_JSON = T.StructType([
    T.StructField("chemicals", T.ArrayType(T.StringType())),
    T.StructField("diseases", T.ArrayType(T.StringType())),
    T.StructField("proteins", T.ArrayType(T.StringType())),
])


def write_vocabulary_json(spark: SparkSession, lists: DataFrame, path: str,
                          reuse: bool = True) -> None:
    """Save ``(kind, terms)`` rows as one JSON object in one file under ``path``.

    With ``reuse``, a finished file for the same inputs is kept as it is.
    """
    if reuse and is_complete(spark, path):
        return
    obj = vocabulary_object(lists).coalesce(1)
    publish(spark, lambda target: obj.write.mode("errorifexists").json(target), path)


def read_vocabulary_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a vocabulary JSON object back as rows ``(kind, terms, n_terms)``.

    ``multi_line`` reads a pretty-printed single-object file.
    """
    obj = spark.read.schema(VOCABULARY_JSON).option("multiLine", multi_line).json(path)
    rows = F.array(*[F.struct(F.lit(k).alias("kind"),
                              F.coalesce(F.col(LIST_OF_KIND[k]), F.array().cast("array<string>"))
                              .alias("terms")) for k in KINDS])
    return (obj.select(F.explode(rows).alias("r"))
            .select("r.kind", "r.terms", F.size("r.terms").cast("int").alias("n_terms")))


def read_vocabulary_terms(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """``kind, term, term_pos`` of a vocabulary JSON object: the vocabulary that jobs take.

    As on any load, null elements are dropped before positions are given, and terms become lower-case.
    """
    lists = spark.read.schema(VOCABULARY_JSON).option("multiLine", multi_line).json(path)
    return scan_vocabulary(lists.withColumn("file_name", F.lit(path))).select("kind", "term", "term_pos")
