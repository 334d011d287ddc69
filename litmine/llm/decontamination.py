"""Find benchmark items inside training documents.

The benchmark is the index and the corpus is the stream of queries. Items stand in an
inverted index with BM25 weights. Every passage of every document is searched in it by
block-max WAND: posting lists carry the highest weight of the list and of each block, so
that a passage skips all items that cannot reach the threshold. Items found this way are
verified: the passage must hold most of the item in order, and where answers stand apart
from the questions, most of each.

A weight is divided by its item's own score, so that 1 means that all of the item's words
are there, whatever its length.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.words import words_of
from litmine.session import materialize, small_side

#: Share of an item's own BM25 score that a passage must reach.
SCORE = 0.75
#: Share of the word runs of the question, and of a separate answer, that a passage must hold.
OVERLAP = 0.6
#: Length of the compared word runs.
RUN = 3
#: Entries of a posting list under one block maximum.
BLOCK = 16
#: Neighbouring items share one bound in the first test of a passage; so many bounds there are.
BOUNDS = 64
#: Items in one index; a larger benchmark is searched in several passes.
ITEMS_PER_INDEX = 50_000


def runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of ``RUN`` words; a shorter list is one run."""
    return {tuple(words[i:i + RUN]) for i in range(max(len(words) - RUN + 1, 1))} if words else set()


class BenchmarkCounts:
    """What the scores need to know of the whole benchmark, however many indexes it is split into."""

    def __init__(self):
        self.items = self.words = self.longest = 0
        self.held: Counter[bytes] = Counter()  # items that hold each word

    def add(self, items: list[tuple]) -> None:
        for _, question, answer in items:
            words = words_of(question) + words_of(answer)
            self.items, self.words, self.longest = self.items + 1, self.words + len(words), max(self.longest, len(words))
            self.held.update(set(words))


class BenchmarkIndex:
    """Inverted index of benchmark items with block maxima."""

    def __init__(self, items: list[tuple], counts_of_all: BenchmarkCounts | None = None, k1: float = 1.2, b: float = 0.75):
        """``items`` holds (item id, question, answer). ``counts_of_all`` is needed if there are more items than these."""
        if counts_of_all is None:
            counts_of_all = BenchmarkCounts()
            counts_of_all.add(items)
        self.ids = [item[0] for item in items]
        self.parts = [(words_of(q), words_of(a)) for _, q, a in items]
        counts = [Counter(q + a) for q, a in self.parts]
        self.lengths = [sum(c.values()) for c in counts]
        n_items = counts_of_all.items
        mean = counts_of_all.words / max(n_items, 1) or 1.0
        rarity = {w: math.log(1 + (n_items - n + 0.5) / (n + 0.5))
                  for w in {w for c in counts for w in c} for n in (counts_of_all.held[w],)}
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for item, words in enumerate(counts):
            scale = k1 * (1 - b + b * self.lengths[item] / mean)
            weights = {w: rarity[w] * n * (k1 + 1) / (n + scale) for w, n in words.items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings.setdefault(word, []).append((item, weight / own))
        self.terms = {word: i for i, word in enumerate(postings)}
        self.items = [[item for item, _ in p] for p in postings.values()]
        self.weights = [[w for _, w in p] for p in postings.values()]
        self.block_maxima = [[max(w[i:i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.maxima = [max(m) for m in self.block_maxima]
        self.bounds = np.zeros((len(self.terms), BOUNDS), np.float32)
        for term, (held_by, own) in enumerate(zip(self.items, self.weights, strict=True)):
            np.maximum.at(self.bounds[term], np.array(held_by) * BOUNDS // len(items), own)
        self.passage = max(counts_of_all.longest, 1)

    def search(self, terms: list[int], least: float = SCORE) -> Iterator[int]:
        """Items whose weights over ``terms`` sum to ``least`` or more, by block-max WAND."""
        items, weights, maxima = self.items, self.weights, self.maxima
        cursors = [[items[t][0], 0, t] for t in terms]  # item, place in the list, term
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, cursor in enumerate(cursors):
                bound += maxima[cursor[2]]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, block_end = 0.0, math.inf
            for _, place, t in cursors[:pivot + 1]:
                block = bisect_left(items[t], item, place) // BLOCK
                if block < len(self.block_maxima[t]):
                    bound += self.block_maxima[t][block]
                    block_end = min(block_end, items[t][min((block + 1) * BLOCK, len(items[t])) - 1])
            if bound >= least:
                target = item
                if cursors[0][0] == item:
                    if sum(weights[t][place] for _, place, t in cursors[:pivot + 1]) >= least:
                        yield item
                    target = item + 1
            else:
                target = block_end + 1
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0])
                target = max(target, item + 1)
            for cursor in cursors[:pivot + 1]:
                place = bisect_left(items[cursor[2]], target, cursor[1])
                cursor[0], cursor[1] = (items[cursor[2]][place] if place < len(items[cursor[2]]) else math.inf), place
            cursors = [c for c in cursors if c[0] != math.inf]

    def find(self, text: str | None) -> dict[int, tuple[float, float]]:
        """Verified items of a whole text, each with its best question and answer overlap.

        Passages are twice as long as the longest item and start at every such length, so an
        item is always whole in one of them.
        """
        words = words_of(text)
        found: dict[int, tuple[float, float]] = {}
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return found
        # The first test of WAND for all passages at once: could their words reach the threshold?
        second = at // self.passage  # each word is in the passage that starts here and the one before
        pairs = np.concatenate([second, second - 1]) * len(self.terms) + np.tile(terms[at], 2)
        pairs = np.unique(pairs[pairs >= 0])
        passages, terms = np.divmod(pairs, len(self.terms))
        first = np.flatnonzero(np.diff(passages, prepend=-1))
        hopeful = np.add.reduceat(self.bounds[terms], first).max(axis=1) >= SCORE - 1e-5
        for i in np.flatnonzero(hopeful).tolist():
            start = int(passages[first[i]]) * self.passage
            end = start + 2 * self.passage
            distinct = terms[first[i]:first[i + 1] if i + 1 < len(first) else None].tolist()
            passage_runs = None
            for item in self.search(distinct):
                if passage_runs is None:
                    passage_runs = {n: {tuple(words[i:i + n]) for i in range(start, min(end, len(words)) - n + 1)}
                                    for n in range(1, RUN + 1)}
                overlaps = tuple(self._held(part, passage_runs) for part in self.parts[item])
                if min(overlaps) >= OVERLAP:
                    found[item] = max(overlaps, found.get(item, (0.0, 0.0)))
        return found

    @staticmethod
    def _held(part: list[bytes], passage_runs: dict[int, set]) -> float:
        """Share of a part's word runs that the passage holds; an empty part is held."""
        wanted = runs(part)
        return len(wanted & passage_runs[min(len(part), RUN)]) / len(wanted) if wanted else 1.0


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", question_col: str = "text",
                         answer_col: str | None = None) -> DataFrame:
    """``id, item, question_overlap, answer_overlap``: one row per document row and item it holds.

    Without ``answer_col``, ``question_overlap`` is that of the whole item and ``answer_overlap``
    is 1. Items without a word, and documents without one, match nothing. Repeated rows match
    alike; other columns are ignored.
    """
    kept = items.where(F.col(question_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(question_col).alias("question"),
        (F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer"))
    n_parts = max(1, math.ceil(kept.count() / ITEMS_PER_INDEX))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    item_type = kept.schema["item"].dataType.simpleString()

    def block(part: int) -> list[tuple]:
        rows = kept.where(F.pmod(F.xxhash64("item", "question"), F.lit(n_parts)) == part).collect()
        return [(r["item"], r["question"], r["answer"] or "") for r in rows]

    counts = BenchmarkCounts()
    for part in range(n_parts):
        counts.add(block(part))
    found = None
    for part in range(n_parts):
        index = BenchmarkIndex(block(part), counts)
        hits = _search_all(rows, index, f"id {id_type}, item {item_type}, question_overlap double, answer_overlap double")
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose id also stands on a row that holds an item of ``items``.

    Null and empty texts hold none. Other columns stay, whatever their names. Few documents hold an
    item, so their ids are stored first and broadcast if they are small.
    """
    name = "leaked"
    while name in docs.columns:
        name += "_"
    found = find_benchmark_items(docs, items, id_col, text_col).select(F.col(id_col).alias(name)).distinct()
    leaked, _ = small_side(materialize(found, "decontamination"))
    return docs.join(leaked, F.col(id_col).eqNullSafe(F.col(name)), "left_anti")


def _search_all(rows: DataFrame, index: BenchmarkIndex, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            hits = [(row, index.ids[item], question, answer)
                    for row, text in enumerate(batch.column(1).to_pylist())
                    for item, (question, answer) in index.find(text).items()]
            places, ids, questions, answers = zip(*hits, strict=True) if hits else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places, pa.int64())), pa.array(ids, item_type),
                 pa.array(questions, pa.float64()), pa.array(answers, pa.float64())],
                names=["id", "item", "question_overlap", "answer_overlap"])

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string
    item_type = to_arrow_type(_parse_datatype_string(schema)["item"].dataType)
    return rows.mapInArrow(search, schema)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document of a table folder holds."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
