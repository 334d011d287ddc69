"""Streaming jobs over a folder of stored tables.

Each job streams one stored table file, runs until everything present is
processed (a restart resumes from the checkpoint), and returns the current
state of its result table.
"""

from __future__ import annotations

import uuid

from litmine.operators.vocabulary import descriptor_vocabulary
from litmine.session import input_signature, list_names, stage_key, work_dir
from litmine.sources import tables
from litmine.streaming import articles as S
from litmine.streaming import wiki as SW


def table_stream_path(folder: str, name: str) -> str:
    """A glob matching exactly the stored table file (file streams need a pattern)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


#: What a stream's state keeps about each file of its table.
FILE = "path string, length long, modified long"


def stream_state(spark, job, folder, name, *fixed):
    """Folder of the state of a job that streams table ``name``, with its checkpoint and its logs.

    A table that only got new files since the last run goes on from where it was. If a file that
    the stream has read was changed or removed, or a ``fixed`` side table was, a new state begins.
    """
    sides = [input_signature(spark, tables.table_path(folder, n)) for n in fixed]
    home = work_dir(spark, job, stage_key(folder, *sides))
    present = {tuple(f) for f in input_signature(spark, tables.table_path(folder, name))}
    states = []
    for state in list_names(spark, home):
        known = spark.read.schema(FILE).parquet(f"{home}/{state}/files")
        states.append((state, {tuple(f) for f in known.collect()}))
    state, known = max((s for s in states if s[1] <= present), key=lambda s: len(s[1]), default=(uuid.uuid4().hex, set()))
    if present - known:
        spark.createDataFrame(sorted(present - known), FILE).write.mode("append").parquet(f"{home}/{state}/files")
    return f"{home}/{state}"


def stream_paragraphs(spark, folder):
    """Paragraphs table kept current from a stream of article file versions."""
    base = stream_state(spark, "stream_paragraphs", folder, "article_files")
    S.stream_paragraphs(spark, table_stream_path(folder, "article_files"), base)
    return S.current_paragraphs(spark, base)


def stream_triples(spark, folder):
    """Triples table kept current from a stream of article file versions."""
    base = stream_state(spark, "stream_triples", folder, "article_files", "descriptors")
    vocab = descriptor_vocabulary(tables.descriptors(spark, folder))
    S.stream_triples(spark, table_stream_path(folder, "article_files"), vocab, base)
    return S.current_triples(spark, base)


def stream_daily_mentions(spark, folder):
    """Mentions by UTC day and kind over every arriving file version."""
    base = stream_state(spark, "stream_daily_mentions", folder, "article_files", "descriptors")
    vocab = descriptor_vocabulary(tables.descriptors(spark, folder))
    S.stream_daily_mentions(spark, table_stream_path(folder, "article_files"), vocab, base)
    return S.daily_mentions(spark, base)


def stream_journal_counts(spark, folder):
    """Per-journal files, versions and unreadable files from a stream of versions."""
    base = stream_state(spark, "stream_journal_counts", folder, "article_files")
    S.stream_journal_counts(spark, table_stream_path(folder, "article_files"), base)
    return S.journal_counts(spark, base)


def stream_latest_wiki(spark, folder):
    """Current text of each article page from a stream of dump pages."""
    base = stream_state(spark, "stream_latest_wiki", folder, "wiki_dump")
    SW.stream_latest_wiki(spark, table_stream_path(folder, "wiki_dump"), base)
    return SW.current_pages(spark, base)
