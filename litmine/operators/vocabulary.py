"""Controlled vocabulary: classification of descriptors, saved term lists.

A vocabulary is a table ``(kind, term, term_pos)``: three ordered term lists
(chemical, protein, disease).  List order matters, since the latest entry
wins when a sentence holds several terms, so every position is an explicit
column.  Descriptor and vocabulary tables are side tables: they do not grow
with the article collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["chemical", "protein", "disease"]
# JSON list name of each kind in a saved vocabulary file.
LIST_OF_KIND = {"chemical": "chemicals", "protein": "proteins", "disease": "diseases"}
# Tree-number prefixes: D12 marks proteins, C diseases, any other D chemicals.
PROTEIN_PREFIX, DISEASE_PREFIX, CHEMICAL_PREFIX = "D12", "C", "D"
TREE_NUMBER_FORM = r"^[A-Z][0-9]{2}(\.[0-9]{3})*$"
LABELS = ["O", "B-CHEM", "I-CHEM", "B-PROT", "I-PROT", "B-DIS", "I-DIS"]


def deciding_tree_number(tree_numbers):
    """First tree number that qualifies for any kind (starts with C or D)."""
    qualifying = F.filter(tree_numbers, lambda t: t.startswith(DISEASE_PREFIX)
                          | t.startswith(CHEMICAL_PREFIX))
    return F.get(qualifying, 0)


def kind_of(tree_number):
    return (F.when(tree_number.startswith(PROTEIN_PREFIX), F.lit("protein"))
            .when(tree_number.startswith(DISEASE_PREFIX), F.lit("disease"))
            .when(tree_number.startswith(CHEMICAL_PREFIX), F.lit("chemical")))


def classify_descriptors(descriptors: DataFrame) -> DataFrame:
    """Kind of each descriptor by its first qualifying tree number.

    One row per classified record: kind, term (lower-cased name), term_pos
    (0-based among the kind's records in file order), descriptor_ui and the
    deciding tree_number.  Records with no qualifying tree number are dropped.
    """
    decided = descriptors.select(
        "descriptor_ui", "record_pos",
        F.lower(F.col("descriptor_name.string")).alias("term"),
        deciding_tree_number(F.col("tree_number_list.tree_number")).alias("tree_number"),
    ).where(F.col("tree_number").isNotNull())
    by_kind = Window.partitionBy("kind").orderBy("record_pos")
    return (decided.withColumn("kind", kind_of(F.col("tree_number")))
            .withColumn("term_pos", (F.row_number().over(by_kind) - 1).cast("int"))
            .select("kind", "term", "term_pos", "descriptor_ui", "tree_number"))


def descriptor_vocabulary(descriptors: DataFrame) -> DataFrame:
    """``(kind, term, term_pos)`` of the descriptor file."""
    return classify_descriptors(descriptors).select("kind", "term", "term_pos")


def scan_vocabulary(vocab_files: DataFrame) -> DataFrame:
    """One row per listed term of each saved file: file_name, kind, term_pos, term.

    Null elements are dropped before positions are assigned; terms are
    lower-cased as on load; repeats stay.
    """
    lists = F.array(*[
        F.struct(F.lit(kind).alias("kind"),
                 F.filter(F.col(LIST_OF_KIND[kind]), lambda t: t.isNotNull()).alias("terms"))
        for kind in KINDS])
    per_kind = vocab_files.select("file_name", F.explode(lists).alias("l"))
    return per_kind.select(
        "file_name", F.col("l.kind").alias("kind"),
        F.posexplode("l.terms").alias("term_pos", "term"),
    ).select("file_name", "kind", F.col("term_pos").cast("int"), F.lower("term").alias("term"))


def newest_vocab_file(vocab_files: DataFrame) -> DataFrame:
    """The saved file with the greatest ``saved_at`` (ties: greatest name)."""
    newest = vocab_files.agg(F.max(F.struct("saved_at", "file_name")).alias("m")).select(
        F.col("m.file_name").alias("file_name"))
    return vocab_files.join(newest, "file_name", "left_semi")


def saved_vocabulary(vocab_files: DataFrame) -> DataFrame:
    """``(kind, term, term_pos)`` of the newest saved vocabulary file."""
    return scan_vocabulary(newest_vocab_file(vocab_files)).select("kind", "term", "term_pos")


def saved_lists(vocab_files: DataFrame) -> DataFrame:
    """``kind, terms`` of one saved file, its lists as they are (none without a file)."""
    return vocab_files.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(name).alias("terms")) for kind, name in LIST_OF_KIND.items()]))
        .alias("l")).select("l.*")


def add_terms(base: DataFrame, added: DataFrame) -> DataFrame:
    """Append terms to each kind after its last base position.

    ``base`` and ``added`` are ``(kind, term, term_pos)``; added terms are
    lower-cased and keep their relative order.  Nothing is de-duplicated.
    """
    offsets = base.groupBy("kind").agg((F.max("term_pos") + 1).alias("offset"))
    appended = (added.join(F.broadcast(offsets), "kind", "left")
                .select("kind", F.lower("term").alias("term"),
                        (F.coalesce("offset", F.lit(0)) + F.col("term_pos")).cast("int")
                        .alias("term_pos"),
                        F.lit("added").alias("origin")))
    return (base.select("kind", "term", F.col("term_pos").cast("int"), F.lit("base").alias("origin"))
            .unionByName(appended))


def build_vocabulary(vocab: DataFrame) -> DataFrame:
    """One row per kind with its ordered term list: kind, terms, n_terms.

    Kinds without terms get an empty list.
    """
    lists = vocab.groupBy("kind").agg(
        F.sort_array(F.collect_list(F.struct("term_pos", "term"))).alias("entries"))
    kinds = vocab.sparkSession.createDataFrame([(k,) for k in KINDS], "kind string")
    return (kinds.join(lists, "kind", "left")
            .select("kind", F.coalesce(F.transform("entries", lambda e: e["term"]),
                                       F.array().cast("array<string>")).alias("terms"))
            .withColumn("n_terms", F.size("terms").cast("int")))


def vocabulary_object(lists: DataFrame) -> DataFrame:
    """The three lists of ``build_vocabulary`` as one row: chemicals, diseases, proteins."""
    row = lists.agg(*[
        F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("terms"))),
                   F.array().cast("array<string>")).alias(LIST_OF_KIND[kind])
        for kind in KINDS])
    return row.select("chemicals", "diseases", "proteins")


def vocabulary_conflicts(scanned: DataFrame) -> DataFrame:
    """Terms listed under two kinds, or twice in one kind, per saved file."""
    return (scanned.groupBy("file_name", "term")
            .agg(F.sort_array(F.collect_set("kind")).alias("kinds"),
                 F.count("*").alias("n_entries"))
            .where(F.col("n_entries") >= 2))


def validate_descriptors(descriptors: DataFrame) -> DataFrame:
    """One row per descriptor and issue found before classification."""
    tn = F.col("tree_number_list.tree_number")
    name = F.col("descriptor_name.string")
    empty = tn.isNull() | (F.size(tn) == 0)
    checks = [
        ("no_tree_numbers", empty),
        ("unclassified", ~empty & deciding_tree_number(tn).isNull()),
        ("bad_tree_number", ~empty & F.exists(
            tn, lambda t: t.isNull() | ~t.rlike(TREE_NUMBER_FORM))),
        ("outer_space", name.rlike(r"(?U)^\s|\s$")),
        ("non_ascii_name", name.rlike(r"[^\x00-\x7F]")),
        ("null_name", name.isNull()),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
                       for label, cond in checks])
    return (descriptors.select("descriptor_ui", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))
