"""litmine: literature mining on Spark.

Turns collections of full-text XML articles, controlled vocabularies, word
embeddings and encyclopedia dumps into tables: paragraphs, sentences, tokens,
vocabulary mentions, chemical-protein-disease triples, embedding neighbours and
sequence-tagger marginals.  Every job is a DataFrame-to-DataFrame function, so
Catalyst plans the whole chain and the work scales with the cluster.
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
