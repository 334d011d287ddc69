"""Later mining runs, which start from what an earlier run stored.

The first run stores the list of its articles. A later run reads that list instead of listing the
files anew, takes a saved vocabulary and a saved embedding model, and mines the listed articles in
their latest versions. So files that arrive under other paths change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import embeddings as E
from litmine.operators import vocabulary as V
from litmine.plans.corpus import Corpus
from litmine.plans.embedding import EXPANSION_THRESHOLD, NEIGHBOUR_COUNT
from litmine.plans.mining import _corpus
from litmine.session import input_signature, small_side, stage_key, work_dir
from litmine.sinks.stages import stored
from litmine.sinks.vocabulary import read_vocabulary_terms, write_vocabulary_json
from litmine.sources import tables

#: The first run lists what was modified before this time.
FIRST_RUN = "2016-01-01 00:00:00 UTC"
#: Saved vocabularies that were not extended yet.
BASE_FILES = "vocab/base_"


def base_vocabulary(vocab_files: DataFrame) -> DataFrame:
    """The newest saved file of base terms in which each of the three lists has a term (no row if there is none)."""
    full = [F.exists(F.coalesce(name, F.array()), lambda term: term.isNotNull()) for name in V.LIST_OF_KIND.values()]
    return V.newest_vocab_file(vocab_files.where(
        F.col("file_name").startswith(BASE_FILES) & full[0] & full[1] & full[2]))


def mine_listed(corpus: Corpus, listed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Triples of the ``corpus`` articles whose ``path`` is ``listed``.

    A list that may be broadcast is applied before any text is read; a longer one to the few rows found.
    """
    paths, small = small_side(listed.select(F.col("path").alias("doc_id")))
    if small:
        corpus = Corpus(None, current=corpus.parsed.join(paths, "doc_id", "left_semi"))
    return corpus.triples(vocab).join(paths, "doc_id", "left_semi")


def remine_listed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the mining job from a stored article list, vocabulary file and embedding model.

    The vocabulary file's terms get their three nearest words of the model as in ``expand_vocabulary``.
    The extended vocabulary is saved as a JSON file of three lists, and the triples as a table. Without
    a usable vocabulary file there are no rows.
    """
    signatures = {name: input_signature(spark, tables.table_path(folder, name))
                  for name in ("article_files", "vocab_files", "word_vectors")}
    list_path = work_dir(spark, "article_list", stage_key(FIRST_RUN, signatures["article_files"]))
    stored(spark, list_path, lambda: tables.article_files(spark, folder).where(
        F.col("modification_time") < F.lit(FIRST_RUN).cast("timestamp")).select("path").distinct())

    vocabulary = work_dir(spark, "listed_vocabulary", stage_key(signatures["vocab_files"], signatures["word_vectors"]))
    saved = base_vocabulary(tables.vocab_files(spark, folder))
    write_vocabulary_json(spark, V.saved_lists(saved), f"{vocabulary}/base")

    def extended() -> DataFrame:
        seeds = read_vocabulary_terms(spark, f"{vocabulary}/base")
        neighbours = E.nearest_terms(seeds, tables.word_vectors(spark, folder), NEIGHBOUR_COUNT)
        return E.expand_vocabulary(seeds, neighbours, EXPANSION_THRESHOLD, "below")

    terms = stored(spark, f"{vocabulary}/table", extended)
    write_vocabulary_json(spark, V.build_vocabulary(terms), f"{vocabulary}/extended")
    return stored(spark, work_dir(spark, "listed_triples", stage_key(list_path, vocabulary)), lambda: mine_listed(
        _corpus(spark, folder), spark.read.parquet(list_path), terms.select("kind", "term", "term_pos")))
