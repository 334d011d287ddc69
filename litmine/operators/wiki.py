"""Encyclopedia dumps: one row per page element, revisions nested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.functions.text import strip_outer
from litmine.operators.joins import look_up
from litmine.session import materialize


def scan_wiki_pages(dump: DataFrame) -> DataFrame:
    """One row per revision with text: page_id, ns, title, rev_idx, rev_id, timestamp, text.

    Repeated page rows are identical copies and count once; revisions keep
    their stored list position.
    """
    revs = dump.select(F.col("id").alias("page_id"), "ns", "title",
                       F.posexplode("revision").alias("rev_idx", "r"))
    return (revs.where(F.col("r.text").isNotNull())
            .select("page_id", "ns", "title", F.col("rev_idx").cast("int"),
                    F.col("r.id").alias("rev_id"), F.col("r.timestamp").alias("timestamp"),
                    F.col("r.text").alias("text"))
            .dropDuplicates(["page_id", "rev_idx"]))


def latest_revision(revisions) -> F.Column:
    """Newest revision with text inside one page row (greatest timestamp, then id).

    Chosen with array functions inside the row, so no shuffle is needed.
    """
    with_text = F.filter(revisions, lambda r: r["text"].isNotNull())
    keyed = F.transform(with_text, lambda r: F.struct(
        r["timestamp"].alias("timestamp"), r["id"].alias("rev_id"), r["text"].alias("text")))
    return F.array_max(keyed)


def latest_wiki_revisions(dump: DataFrame) -> DataFrame:
    """Current text of each article page (ns 0, not a redirect)."""
    pages = dump.where((F.col("ns") == 0) & F.col("redirect").isNull())
    latest = pages.select(F.col("id").alias("page_id"), "title",
                          latest_revision(F.col("revision")).alias("r"))
    return (latest.where(F.col("r").isNotNull())
            .select("page_id", "title", F.col("r.rev_id").alias("rev_id"),
                    F.col("r.timestamp").alias("timestamp"), F.col("r.text").alias("text"))
            .dropDuplicates(["page_id"]))


def page_name(text: Column) -> Column:
    """What titles, redirect targets and terms are compared by: lower case, without outer white space."""
    return F.lower(strip_outer(text))


def resolved_titles(dump: DataFrame) -> DataFrame:
    """``name, page_id, title, n_redirects``: the page that each article name leads to in the end.

    If several pages have a name, those that are no redirect go first, then the smallest id. Names
    whose redirects end at a missing page or run in a circle are left out.

    Each round, every open redirect takes over the pointer of the page it points to. So the length it
    has covered doubles, and a chain takes a number of rounds that grows with the logarithm of its length.
    """
    pages = dump.where("ns = 0").select(
        page_name(F.col("title")).alias("name"), "id", "title", page_name(F.col("redirect")).alias("target"))
    by_name = materialize(pages.groupBy("name").agg(
        F.min(F.struct(F.col("target").isNotNull().alias("redirects"), "id", "title", "target")).alias("page"))
        .select("name", "page.*"), "page_names")
    ends = by_name.where("not redirects").select("name", F.col("id").alias("page_id"), "title")
    pointers = by_name.where("redirects").select("name", "target", F.lit(1).cast("long").alias("steps"))
    # A chain without a circle has fewer steps than there are redirects.
    longest, covered = pointers.count(), 1
    while covered <= longest:
        following = pointers.select(F.col("name").alias("target"), F.col("target").alias("next"),
                                    F.col("steps").alias("more"))
        pointers = materialize(look_up(pointers, following, "target").select(
            "name", F.coalesce("next", "target").alias("target"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved")),
            "page_names")
        if not pointers.where("moved").head(1):
            break
        pointers, covered = pointers.drop("moved"), covered * 2
    reached = look_up(pointers.select("name", "target", "steps"), ends.withColumnRenamed("name", "target"), "target")
    return ends.select("name", "page_id", "title", F.lit(0).alias("n_redirects")).unionByName(
        reached.where("page_id is not null").select("name", "page_id", "title", F.col("steps").cast("int").alias("n_redirects")))
