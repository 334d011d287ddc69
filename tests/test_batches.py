"""Large Arrow batches are worked on in pieces."""

import pyarrow as pa
from pyspark.sql import functions as F

from litmine.functions.batches import PIECE_BYTES, pieces
from litmine.operators import articles as A
from litmine.session import PYTHON_BATCH_BYTES, limit_python_batches


def test_python_workers_get_small_batches(spark):
    session = spark.newSession()
    limit_python_batches(session)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    rows = session.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), F.lit(10_000)).alias("text"))
    found = [r["size"] for r in rows.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 1.1 * PYTHON_BATCH_BYTES


def test_a_large_batch_of_articles_is_parsed_in_pieces():
    content = b"<article><body><p>" + b"Cells were washed. " * 500 + b"</p></body></article>"
    n = 5 * PIECE_BYTES // len(content)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([f"j/{i}.nxml" for i in range(n)]), pa.array([0] * n, pa.timestamp("us")), pa.array([content] * n)],
        names=["path", "modification_time", "content"])
    parsed = list(A._parse_batches(iter([batch])))
    assert len(parsed) >= 5 and max(p.nbytes for p in parsed) < 2 * PIECE_BYTES
    assert [d for p in parsed for d in p.column("doc_id").to_pylist()] == batch.column("path").to_pylist()


def test_pieces_keep_a_row_larger_than_a_piece():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 50, "b", "c"])], names=["t"])
    assert [p.column("t").to_pylist() for p in pieces([batch], 10)] == [["a" * 50], ["b"], ["c"]]
    assert list(pieces([batch.slice(0, 0)])) == []
