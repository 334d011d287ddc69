"""The whole mining job: sample, corpus, embeddings, expanded vocabulary, triples.

Every stage is stored under the work folder in a place named by a digest of
its inputs and parameters, and a rerun reuses every finished stage: the
manifest, the sentence corpus (also as text lines), the word2vec model, the
extended vocabulary (also as a three-list JSON file) and the triples table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import articles as A
from litmine.operators import embeddings as E
from litmine.operators import vocabulary as V
from litmine.plans.corpus import Corpus
from litmine.plans.embedding import (EXPANSION_THRESHOLD, NEIGHBOUR_COUNT, W2V_SETTINGS,
                                     corpus_lines, fit_embeddings, model_vectors, text_lines)
from litmine.session import input_signature, is_complete, listing_signature, publish, stage_key
from litmine.sinks.stages import stored
from litmine.sinks.vocabulary import write_vocabulary_json
from litmine.sources.files import list_article_files, read_descriptors


def mine_relationships(spark: SparkSession, workdir: str, articles: str, descriptors: str,
                       fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Triples of a seeded sample of articles, with an embedding-extended vocabulary.

    ``articles`` is a folder tree of ``.nxml`` files (or a stored listing);
    ``descriptors`` the descriptor XML file (or a stored table).
    """
    workdir = workdir.rstrip("/")
    files = list_article_files(spark, articles)
    a_sig = listing_signature(files)
    d_sig = input_signature(spark, descriptors)

    manifest_path = f"{workdir}/manifest-{stage_key(a_sig)}"
    stored(spark, manifest_path, lambda: A.manifest(files))

    sample_key = stage_key(a_sig, fraction, seed)
    sampled = files.where(A.sample_paths(F.col("path"), fraction, seed))
    corpus = Corpus.stored(spark, sampled, f"{workdir}/corpus-{sample_key}/articles")
    lines = stored(spark, f"{workdir}/corpus-{sample_key}/lines", lambda: corpus_lines(corpus))
    if not is_complete(spark, f"{workdir}/corpus-{sample_key}/text"):
        publish(spark, lambda target: text_lines(lines).write.mode("errorifexists").text(target),
                f"{workdir}/corpus-{sample_key}/text")

    model_key = stage_key(sample_key, W2V_SETTINGS, seed)
    model = fit_embeddings(lines, f"{workdir}/word2vec-{model_key}", seed=seed)

    vocab_key = stage_key(model_key, d_sig, EXPANSION_THRESHOLD, NEIGHBOUR_COUNT, "below")

    def extended():
        vocab = V.descriptor_vocabulary(read_descriptors(spark, descriptors))
        vectors = model_vectors(model, spark)
        nb = E.nearest_terms(vocab, vectors, NEIGHBOUR_COUNT)
        return E.expand_vocabulary(vocab, nb, EXPANSION_THRESHOLD, "below")

    ext = stored(spark, f"{workdir}/extended-{vocab_key}/table", extended)
    write_vocabulary_json(spark, V.build_vocabulary(ext), f"{workdir}/extended-{vocab_key}/json")

    triples_key = stage_key(sample_key, vocab_key)
    return stored(spark, f"{workdir}/triples-{triples_key}",
                  lambda: corpus.triples(ext.select("kind", "term", "term_pos")))
