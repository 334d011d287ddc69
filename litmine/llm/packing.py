"""Pack tokenised documents into training sequences of one length.

1. Executors tokenise whole texts, and cut only documents that are longer than a sequence.
2. Spark counts the pieces of each length. That is at most one number for each length, whatever
   the size of the corpus, and all that the search in ``bin_completion`` needs.
3. Each piece gets its number among those of its length, and with it its place in the plan.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.bin_completion import Packing, pack_lengths
from litmine.llm.grouping import running
from litmine.llm.token_counts import byte_letters, load_tokenizer
from litmine.session import materialize

#: Tokens of a sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 4096, 1
#: Words and word parts that a worker remembers before it starts anew.
REMEMBERED = 1_000_000


def letters_encoder(definition: str) -> Callable[[str], list[int]] | None:
    """A quick encoder of lower-case strings of letters, or None if the definition has no such form.

    Where merges stand in the order of the tokens they make, ranks alone describe the tokenizer, and
    tiktoken encodes short strings several times faster. A zero byte stands for the end of a word.
    """
    model, letters = json.loads(definition)["model"], byte_letters()
    vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix")
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    ends = [vocabulary.get(letter + suffix, len(vocabulary)) for letter in letters] if suffix else []
    if not ends or made != sorted(set(made)) or max(ends) > made[0]:
        return None
    import tiktoken
    ranks = {}
    for entry, number in vocabulary.items():
        text, end = (entry.removesuffix(suffix), b"\0") if entry.endswith(suffix) else (entry, b"")
        if all(c in letters for c in text):
            ranks[bytes(letters[c] for c in text) + end] = number
    encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: encode(text + "\0")


class WordIds(dict):
    """Token ids of strings without white space, as little-endian unsigned 32-bit numbers.

    For tokenizers that lower-case a text and cut it at white space and around runs of letters. A
    missing word is cut there too, so that words share their parts. Words with contractions, marks or
    characters that need normalising go to the tokenizer as they are.
    """

    def __init__(self, definition: str):
        super().__init__()
        import regex
        self.tokenizer = load_tokenizer(definition)
        self.encode_letters = letters_encoder(definition)
        self.parts: dict[str, bytes] = {}
        self.cut = regex.compile(r"\p{L}+|[^\p{L}]+").findall
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            if self.encode_letters and text.isalpha():
                found = np.array(self.encode_letters(text), "<u4").tobytes()
            else:
                found = self.encode(text)
            self.parts[text] = found
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = word.isascii() or "\u0130" not in word and unicodedata.is_normalized("NFC", word) and not any(
            unicodedata.category(c) in ("Cn", "Mn", "Mc", "Me") for c in word)
        if plain and "'" not in word and not any(mark in word for mark in self.special):
            # Python alone writes a sigma at the end of a word in another way.
            ids = b"".join(map(self.part, self.cut(word.replace("\u03a3", "\u03c3").lower())))
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if any(mark in text for mark in ("\x1c", "\x1d", "\x1e", "\x1f")):  # gaps for Python alone
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


_WORKER: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``id, piece, start, length, ids``: each document's tokens, cut only if they fill over a sequence.

    ``ids`` are little-endian unsigned 32-bit numbers. A document ends with ``end_id``; a null or
    empty text has only that. ``start`` counts its tokens in earlier pieces. ``tokenizer_file`` names a
    JSON definition on the machine that plans the job, of a tokenizer that drops white space. Repeated
    rows are pieces of their own. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    key, end = hash(shared.value), np.array([end_id], "<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = WordIds(shared.value)
        words, step = _WORKER[key], 4 * sequence_tokens
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = words.of_text(text or "") + end
                rows += [(doc, i, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step])
                         for i, at in enumerate(range(0, len(ids), step))]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(tokenise, f"id {kind}, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_col)


def _places(packing: Packing) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces go: sorted ``(length, first number)``, and for each the first sequence, pieces a sequence, offset."""
    starts, places, used, sequence = [], [], {}, 0
    for filling, times in packing:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            first = used.get(length, 0)
            starts.append((length, first))
            places.append((sequence, each, offset))
            used[length] = first + each * times
            offset += each * length
        sequence += times
    order = sorted(range(len(starts)), key=starts.__getitem__)
    return (np.array([starts[i] for i in order], np.int64).reshape(-1, 2),
            np.array([places[i] for i in order], np.int64).reshape(-1, 3))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` as the search finds.

    ``pieces`` have a ``length`` from 1 to ``capacity``, and any other columns, which stay. The pieces of a
    sequence follow each other from offset 0 without a gap. An empty table stays empty.
    """
    columns = [f"c{i}" for i in range(len(pieces.columns))]  # any names may occur in the pieces
    length = columns[pieces.columns.index("length")]
    stored = materialize(pieces.toDF(*columns).withColumn("slice", F.spark_partition_id())
                         .withColumn("row", F.monotonically_increasing_id()), "packing")
    counts = {row[0]: row[1] for row in stored.groupBy(length).count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(_places(pack_lengths(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts, places = plan.value
        # Lengths are small, so both parts of a start fit one number that sorts like the pair.
        at = np.searchsorted((starts[:, 0] << 48) + starts[:, 1], (length.to_numpy() << 48) + number.to_numpy(), "right") - 1
        sequence, each, offset = places[at].T
        nth = number.to_numpy() - starts[at, 1]
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length.to_numpy()})

    numbered = running(stored, length, ["row"], {"number": F.lit(1).cast("long")})
    placed = numbered.withColumn("place", place(F.col(length).cast("long"), F.col("number") - 1))
    return placed.select(*[F.col(c).alias(name) for c, name in zip(columns, pieces.columns, strict=True)],
                         "place.sequence_id", "place.offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a table folder in its training sequences, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
