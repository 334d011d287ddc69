"""Readers for raw inputs: article file trees, descriptor XML, vocabulary JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.sources import schemas

DESCRIPTOR_XML = T.StructType([
    T.StructField("DescriptorUI", T.StringType()),
    T.StructField("DescriptorName", T.StructType([T.StructField("String", T.StringType())])),
    T.StructField("TreeNumberList", T.StructType([
        T.StructField("TreeNumber", T.ArrayType(T.StringType()))])),
])


def list_article_files(spark: SparkSession, root: str, glob: str = "*.nxml") -> DataFrame:
    """Every article file under ``root`` (recursively), as a file listing.

    Columns ``path, modification_time, length, content``.  A stored listing
    (a Parquet table with those columns) is read as it is.
    """
    if root.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.ARTICLE_FILES).parquet(root)
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob)
             .load(root))
    return files.select("path", F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def read_descriptors(spark: SparkSession, path: str) -> DataFrame:
    """Descriptor records with the schema of the descriptor table.

    A ``.parquet`` path is a stored table; anything else is read as XML with
    one row per ``DescriptorRecord``, ``record_pos`` following file order.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.DESCRIPTORS).parquet(path)
    xml = (spark.read.format("xml").option("rowTag", "DescriptorRecord")
           .schema(DESCRIPTOR_XML).load(path))
    return xml.select(
        F.col("DescriptorUI").alias("descriptor_ui"),
        F.struct(F.col("DescriptorName.String").alias("string")).alias("descriptor_name"),
        F.struct(F.col("TreeNumberList.TreeNumber").alias("tree_number")).alias("tree_number_list"),
        F.lit(None).cast("timestamp").alias("date_created"),
        F.monotonically_increasing_id().alias("record_pos"))


def read_wiki_dump(spark: SparkSession, path: str) -> DataFrame:
    """Encyclopedia dump pages: a stored table, or a raw XML dump with its ``page`` elements.

    A dump is one huge file. It is read as text records that end with a page's closing tag, so
    many tasks share it; each page is then parsed by itself. White space in texts is kept.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.WIKI_DUMP).parquet(path)
    revision = T.StructType([T.StructField("id", T.LongType()),
                             T.StructField("timestamp", T.TimestampType()),
                             T.StructField("contributor", T.StructType([
                                 T.StructField("username", T.StringType())])),
                             T.StructField("text", T.StringType())])
    page = T.StructType([T.StructField("id", T.LongType()), T.StructField("ns", T.IntegerType()),
                         T.StructField("title", T.StringType()),
                         T.StructField("redirect", T.StructType([
                             T.StructField("_title", T.StringType())])),
                         T.StructField("revision", T.ArrayType(revision))])
    records = spark.read.option("lineSep", "</page>").text(path).where(F.col("value").contains("<page"))
    element = F.concat(F.expr("substring(value, locate('<page', value))"), F.lit("</page>"))
    pages = records.select(F.from_xml(element, page, {"ignoreSurroundingSpaces": "false"}).alias("page"))
    return pages.select("page.id", "page.ns", "page.title", F.col("page.redirect._title").alias("redirect"),
                        F.transform("page.revision", lambda r: F.struct(
                            r["id"].alias("id"), r["timestamp"].alias("timestamp"),
                            r["contributor"]["username"].alias("contributor"),
                            r["text"].alias("text"))).alias("revision"))
