"""Stored tables that grow with the listing. The article files here are made up."""

import datetime

from litmine.operators import articles as A
from litmine.plans import streams
from litmine.sources import schemas
from litmine.streaming import articles as S

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2015, 12, 30)


def _write(spark, folder, articles):
    rows = [(f"file:/x/{name}.nxml", START + DAY * day, 1, f"<a><p>{text}</p></a>".encode())
            for name, day, text in articles]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/article_files.parquet")


def test_streams_of_an_empty_table(spark, tmp_path):
    _write(spark, tmp_path, [])
    spark.createDataFrame([], schemas.WIKI_DUMP).write.parquet(f"{tmp_path}/wiki_dump.parquet")
    for job in (streams.stream_paragraphs, streams.stream_journal_counts, streams.stream_latest_wiki):
        found = job(spark, str(tmp_path))
        assert found.columns and found.collect() == []
    base = str(tmp_path / "none")
    for current in (S.current_triples, S.daily_mentions):
        assert current(spark, base).collect() == []
