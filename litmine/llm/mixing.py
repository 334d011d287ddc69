"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mix over its present
share. Each document draws its number of copies from the Poisson distribution with that
mean, by inverting it at a number that a seeded hash gives the document. So the draw needs
no state, is the same on every rerun, and gives each source its weight as the law of large
numbers has it. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from litmine.llm.expressions import let
from litmine.session import materialize, small_side

#: A source's target weight is its size to this power: below 1, small sources gain.
FLATTENING = 0.7
#: A draw with a larger mean is the sum of several with equal means.
LARGEST_MEAN = 16.0
SEED = 20_240_601


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 and so on, up to 1 in double precision."""
    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        total = state["total"] + term
        return F.struct(term.alias("term"), total.alias("total"),
                        F.concat(state["sums"], F.array(total)).alias("sums"))

    first = F.exp(-mean)
    start = F.struct(first.alias("term"), first.alias("total"), F.array(first).alias("sums"))
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step)["sums"]


def source_rates(sizes: DataFrame, weights: DataFrame | None = None, total: float | None = None) -> DataFrame:
    """``source, draws, sums``: draws per document, and the distribution of each.

    ``sizes(source, size)`` is what there is. ``weights(source, weight)`` names the targets; a
    source without one leaves the mix. By default, weights follow from the sizes. ``total`` is
    the size of the mix, by default that of the input.
    """
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(FLATTENING)))
    else:
        targets = weights.select(F.col("source").alias("named"), "weight")
        weighed = sizes.join(targets, F.col("source").eqNullSafe(F.col("named")))
    weighed = weighed.where("size > 0 and weight > 0")
    sums = weighed.agg(F.sum("weight"), F.sum("size")).first()
    scale = float(total if total is not None else sums[1] or 0) / float(sums[0] or 1)
    mean = F.col("weight") * F.lit(scale) / F.col("size")
    draws = F.ceil(mean / LARGEST_MEAN).cast("int")
    return weighed.select("source", draws.alias("draws"), _distribution(mean / draws).alias("sums"))


def replicate(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None,
              seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source", numbered: bool = True) -> DataFrame:
    """The mix: each row of ``docs`` as often as its draw says, in random order.

    Sizes are UTF-8 bytes. Returns the input's columns with ``copy`` (from 1) and
    ``mix_key`` (the random order) after them; input columns of these two names are left
    out. With ``numbered`` false, the columns are the input's alone. Rows with a null source form a source of their own. A source without any text
    has no size and leaves the mix. Repeated rows get the same number of copies each.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    sizes = materialize(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size")), "mixing")
    rates, _ = small_side(source_rates(sizes, weights, total))
    added = ["copy", "mix_key"] if numbered else []
    kept = [c for c in docs.columns if c not in added]

    def draw(number: Column) -> Column:
        """A number from 0 up to 1 that depends on the row, the seed and the draw."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), number, "row_hash"), 11) * F.lit(2.0 ** -53)

    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("own_source"),
                       F.xxhash64(id_col, text_col).alias("row_hash"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda n, number: n + let(draw(number), lambda u: F.size(F.filter("sums", lambda p: p <= u))))
    drawn = (rows.join(rates, F.col("own_source").eqNullSafe(F.col("source")))
             .select("row", "row_hash", copies.alias("copies")).where("copies > 0")
             .select("row", "row_hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    keyed = drawn.select("row", "copy", F.xxhash64(F.lit(seed + 1), "row_hash", "copy").alias("mix_key"))
    return keyed.repartition("mix_key").sortWithinPartitions("mix_key").select("row.*", *added)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a table folder, mixed to flattened source weights."""
    return replicate(spark.read.parquet(f"{folder}/documents.parquet"))
