"""Token counts by table lookup, without running the tokenizer on most of the text.

A byte-pair tokenizer first cuts a text into pre-tokens, then encodes each alone. So a
text has as many tokens as its pre-tokens have together. Two tiers give those lengths:

1. a table of frequent pre-tokens, built once and broadcast. It holds every vocabulary
   entry that is a whole pre-token, so its size is bounded by the vocabulary;
2. a cache in each Python worker, which encodes a pre-token on its first miss.

Nothing is shuffled, and no pre-token leaves the worker that met it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents above this many tokens are flagged.
CONTEXT_TOKENS = 1024
#: Pre-tokens a worker remembers beside the frequent ones before it starts anew.
CACHED_PRETOKENS = 1_000_000

#: How byte-level tokenizers cut a text: contractions, letters, digits, other marks, gaps.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for ASCII text, where the standard library's faster engine does.
ASCII_PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class NewerLetter(Exception):
    """A text holds a character that Unicode tables of different age class differently."""


def _has_newer_letter(pretoken: str) -> bool:
    return any(unicodedata.category(c) == "Cn" for c in pretoken)


class PretokenLengths(dict):
    """Tokens of each pre-token; a missing one is encoded and remembered."""

    def __init__(self, frequent: dict[str, int], encode: Callable[[str], list],
                 limit: int = CACHED_PRETOKENS):
        super().__init__(frequent)
        self.frequent, self.encode, self.limit = frequent, encode, limit

    def __missing__(self, pretoken: str) -> int:
        if not pretoken.isascii() and _has_newer_letter(pretoken):
            raise NewerLetter
        n = len(self.encode(pretoken))
        if len(self) >= len(self.frequent) + self.limit:
            self.clear()
            self.update(self.frequent)
        self[pretoken] = n
        return n


def load_tokenizer(definition: str):
    """A ``tokenizers`` tokenizer from the text of its JSON file."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pretoken_encoder(definition: str) -> Callable[[str], list]:
    """The quickest encoder of single pre-tokens that agrees with the definition.

    Where merges stand in the order of the tokens they make, ranks alone describe the
    tokenizer, and tiktoken encodes a short string several times faster.
    """
    tokenizer, model = load_tokenizer(definition), json.loads(definition)["model"]
    special, letters = set(tokenizer.get_added_tokens_decoder()), byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in pairs]
    if made != sorted(set(made)):
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    import tiktoken
    ranks = {bytes(letters[c] for c in entry): number
             for entry, number in model["vocab"].items() if number not in special}
    return tiktoken.Encoding("ranks", pat_str=PRETOKEN, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def frequent_pretokens(definition: str) -> dict[str, int]:
    """Length 1 for each vocabulary entry that is one whole pre-token and encodes to itself."""
    import regex
    tokenizer, letters, whole = load_tokenizer(definition), byte_letters(), regex.compile(PRETOKEN)
    special = set(tokenizer.get_added_tokens_decoder())
    found = {}
    for entry, number in tokenizer.get_vocab(with_added_tokens=True).items():
        if number in special:
            continue
        try:
            text = bytes(letters[c] for c in entry).decode("utf-8")
        except (KeyError, UnicodeDecodeError):
            continue
        if whole.fullmatch(text) and tokenizer.encode(text, add_special_tokens=False).ids == [number]:
            found[text] = 1
    return found


_WORKER: dict[int, tuple] = {}


def _counter(key: int, definition: str, frequent: dict[str, int]):
    """This worker's counting function; the cache outlives the task."""
    if key not in _WORKER:
        import regex
        tokenizer = load_tokenizer(definition)
        lengths = PretokenLengths(frequent, pretoken_encoder(definition))
        cut, cut_ascii = regex.compile(PRETOKEN).findall, re.compile(ASCII_PRETOKEN, re.ASCII).findall
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

        def count(text: str | None) -> int:
            if not text:
                return 0
            if not any(mark in text for mark in special):
                try:
                    return sum(map(lengths.__getitem__, (cut_ascii if text.isascii() else cut)(text)))
                except NewerLetter:
                    pass
            # Rare: only the tokenizer itself knows where such a text is cut.
            return len(tokenizer.encode(text, add_special_tokens=False).ids)

        _WORKER.clear()
        _WORKER[key] = count
    return _WORKER[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` of each row's whole text.

    ``tokenizer_file`` names a byte-level BPE definition (JSON) on the machine that plans
    the job; executors get it by broadcast. Null and empty texts have no bytes and no
    tokens. Repeated rows are counted alike; other input columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((definition, frequent_pretokens(definition)))
    key = hash((definition, context_tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_tokens = _counter(key, *shared.value)
        for batch in batches:
            tokens = [n_tokens(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > context_tokens).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document of a table folder, by the tokenizer that TOKENIZER_DIR holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
