"""URL filters from a tree of path templates.

The urls of each host form a tree of path segments. Segments that vary (with digits, or
rare among their siblings) become wildcards, and so do branches whose share of bad pages
does not differ from that of their siblings by more than chance. What remains are a few
templates per host. A template is rejected when too few of its labelled pages are good,
smoothed by the host's share and that by the share of all pages. Rules by host and path go
before templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.expressions import ascii_lower
from litmine.session import materialize

#: Verdicts for a host with its subdomains, and paths below one. The longest fitting rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: A segment with a smaller share of its siblings' pages is one of many values.
RARE_SHARE = 0.01
#: Standard errors by which a branch's share of bad pages must differ from its siblings'.
DISTINCT = 3.0
#: Weight of the wider share in a smoothed one, in labelled pages.
SMOOTHING = 20.0
#: Templates with a lower share of good pages are rejected.
PURITY = 0.5


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without a ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits (of equals, the one with the longer host), else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"))):
        own_host, own_path = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _good_share(good: str, labelled: str, wider: Column) -> Column:
    return (F.col(good) + SMOOTHING * wider) / (F.col(labelled) + SMOOTHING)


def build_templates(urls: DataFrame) -> DataFrame:
    """``host, shape, template, purity`` for ``urls(host, path, good)``; ``good`` may be null.

    ``shape`` is a path with its digits as ``#``; many shapes share one template.
    """
    shapes = materialize(
        urls.groupBy("host", _shape(F.col("path")).alias("shape"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled"),
             F.count_if(F.coalesce("good", F.lit(False))).alias("good")), "url_templates")
    steps = shapes.select("*", F.split("shape", "/").alias("parts")) \
        .select("host", "shape", "n", "labelled", "good", F.posexplode("parts").alias("depth", "part"), "parts") \
        .select("host", "shape", "n", "labelled", "good", "depth", "part",
                F.xxhash64(F.slice("parts", F.lit(1), F.col("depth"))).alias("above"))
    branch = ["host", "depth", "above", "part"]
    totals = [F.sum(c).alias(c) for c in ("n", "labelled", "good")]
    branches = steps.groupBy(*branch).agg(*totals)
    level = branches.groupBy(*branch[:3]).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "good")])
    usual = F.col("all_good") / F.col("all_labelled")
    apart = F.abs(F.col("good") / F.col("labelled") - usual) \
        > DISTINCT * F.sqrt(usual * (1 - usual) / F.col("labelled"))
    own = F.when((F.col("n") >= RARE_SHARE * F.col("all_n")) & (F.col("labelled") > 0)
                 & ~F.col("part").contains("#"), apart).otherwise(False)
    kept = branches.join(level, branch[:3]).select(*branch, F.coalesce(own, F.lit(False)).alias("own"))
    named = (steps.join(kept, branch).groupBy("host", "shape", "n", "labelled", "good")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "depth", F.when(F.col("own") | (F.col("part") == ""), F.col("part")).otherwise("*").alias("name"))))
                 .alias("names"))
             .withColumn("template", F.array_join("names.name", "/")))
    named = materialize(named.drop("names"), "url_templates")
    all_good, all_labelled = named.agg(F.sum("good"), F.sum("labelled")).first()
    everywhere = F.lit((all_good or 0) / all_labelled if all_labelled else 1.0)
    hosts = named.groupBy("host").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")) \
        .select("host", _good_share("good", "labelled", everywhere).alias("host_share"))
    templates = named.groupBy("host", "template").agg(*totals).join(hosts, "host") \
        .select("host", "template", _good_share("good", "labelled", F.col("host_share")).alias("purity"))
    return named.select("host", "shape", "template").join(templates, ["host", "template"])


def _shape(path: Column) -> Column:
    return F.regexp_replace(path, "[0-9]+", "#")


def judge_urls(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: dict[str, str] = RULES) -> DataFrame:
    """``id, host, path, rule, verdict, template, purity`` of every row of ``pages``.

    ``labels(url, good)`` holds judged urls. A url that is null or has no ``://`` has an empty
    host and path and fits no rule. Without any labels, templates reject nothing. Repeated
    rows are judged alike; other input columns are ignored.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    labelled = labels.where("good is not null").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    seen = rows.select("host", "path", F.lit(None).cast("boolean").alias("good")).unionByName(labelled)
    templates = build_templates(seen)
    rows = rows.withColumn("shape", _shape(F.col("path")))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                         F.lit(None).cast("string"))
    by_template = F.when(F.col("purity") < PURITY, "block").otherwise("allow")
    return (rows.join(templates, ["host", "shape"], "left").withColumn("rule", rule)
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page of a table folder.

    The number in a page's path is the id of the document made from it. A page is good when
    that document's label has quality and no toxicity.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:[./]|$)", 1)
    numbered = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id")).where("doc_id is not null")
    judged = numbered.join(labels, "doc_id").select("url", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return judge_urls(pages, judged)
