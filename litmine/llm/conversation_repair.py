"""Find faults in conversations, and repair each one as cheaply as possible.

Turns that are blank or repeat an earlier one have to go. Others may stay, get the user's or the
assistant's role, or go too. Empty turns may be inserted. What each edit costs is in
``turn_grammar``, with the search for the cheapest repair.

Spark numbers the turns, finds their faults and writes each conversation as a string of letters. It
also counts the pairs of letters from which the shared grammar is made. Conversations then only look
up what their pairs have in common. Texts are not read again until the repaired ones are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.turn_grammar import FINE, LOST, ROLES, RULE_TURNS, TRUNCATED, Grammar, letter, repaired
from litmine.llm.turns import numbered_turns, said
from litmine.session import materialize

#: Rules of the grammar, and how many pairs become rules before pairs are counted again.
RULES, RULES_AT_ONCE = 256, 32
#: Rows of a batch of repaired turns.
BATCH = 10_000


def learn_rules(strings: DataFrame, rules: int = RULES) -> list[str]:
    """Re-Pair over ``strings(letters, n)``: the most frequent pair becomes a new letter, and so on.

    Rules only save work. What no rule covers is worked out letter by letter, so their number
    never changes a repair.
    """
    found: list[str] = []
    turns = {letter(role, fault): 1 for role in range(len(ROLES)) for fault in (FINE, TRUNCATED, LOST)}
    while len(found) < rules:
        places = F.sequence(F.lit(1), F.length("letters") - 1)
        pairs = strings.where("length(letters) > 1").select(
            "n", F.explode(F.transform(places, lambda i: F.substring("letters", i, F.lit(2)))).alias("pair"))
        frequent = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair")
        new = [row.pair for row in frequent.limit(RULES_AT_ONCE).collect() if sum(map(turns.get, row.pair)) <= RULE_TURNS]
        new = new[:rules - len(found)]
        if not new:
            break
        letters = F.col("letters")
        for pair in new:
            name = chr(0xE000 + len(found))
            turns[name] = sum(map(turns.get, pair))
            letters = F.replace(letters, F.lit(pair), F.lit(name))
            found.append(pair)
        strings = materialize(strings.select(letters.alias("letters"), "n"), "turn_grammar")
    return found


def _repair(strings: DataFrame, rules: list[str]) -> DataFrame:
    """``conv_id, letters, illegal, cost, audit`` of ``strings(conv_id, letters)``."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, known = Grammar(rules), {}
        for batch in batches:
            letters = batch.column(1).to_pylist()
            for turns in set(letters) - known.keys():
                if len(turns) <= RULE_TURNS:
                    known[turns] = grammar.repair(turns)
            results = [known.get(turns) or grammar.repair(turns) for turns in letters]
            columns = [pa.array(c, k) for c, k in zip(zip(*results, strict=True), (pa.int64(), pa.int64(), pa.string()),
                                                      strict=True)] if results else [pa.array([], k) for k in
                                                                                     (pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=["conv_id", "letters", "illegal", "cost", "audit"])

    kind = strings.schema["conv_id"].dataType.simpleString()
    return strings.mapInArrow(repair, f"conv_id {kind}, letters string, illegal long, cost long, audit string")


def _edited(repairs: DataFrame) -> DataFrame:
    """``conv_id, place, depth, new_role`` of each turn that a repaired conversation has."""
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [kind, pa.int32(), pa.int32(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              names=["conv_id", "place", "depth", "new_role"])

        for batch in batches:
            rows, kind = [], batch.schema.field(0).type
            for conversation, letters, audit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                for place, (depth, role) in enumerate(repaired(letters, audit)):
                    rows.append((conversation, place, depth, role))
                    if len(rows) == BATCH:
                        yield flush()
                        rows = []
            yield flush()

    kind = repairs.schema["conv_id"].dataType.simpleString()
    return repairs.select("conv_id", "letters", "audit").mapInArrow(
        edit, f"conv_id {kind}, place int, depth int, new_role string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and the repaired turns.

    Reports: ``conv_id``; ``gaps`` (numbers between the least and the greatest ``turn`` that no row has;
    null turns do not count); ``blank``, ``duplicate`` and ``truncated`` turns, each counted for its first
    fault only; ``illegal`` (neighbours whose roles may not follow each other); ``cost`` of the repair; and
    ``audit``, one letter for each edit: Keep, Rerole, Delete or Insert.

    Repaired: ``conv_id, place, role, text`` of each turn left, ``place`` counting from 0.

    A null role or text is empty, and rows without a ``conv_id`` are left out. ``numbered_turns`` says how
    turns are ordered. Repeated rows are duplicates. Other columns are ignored. An empty table gives two.
    """
    text, initial = F.col("text"), F.left("role", F.lit(1))
    rows = materialize(numbered_turns(
        turns, blank=~text.rlike(r"[^\x20\x09-\x0D]"), truncated=~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"),
        role_number=F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), initial) * (initial != "").cast("int"), F.lit(0)),
                               F.lit(len(ROLES))) - 1), "conversation_repair")
    first = rows.groupBy("conv_id", "a", "b").agg(F.min("depth").alias("depth")).select(
        "conv_id", "depth", F.lit(True).alias("first"))
    lost = F.col("blank") | F.col("first").isNull()
    judged = rows.join(first, ["conv_id", "depth"], "left").select(
        "conv_id", "turn", "depth", "a", "b", "blank", (~F.col("blank") & lost).alias("duplicate"),
        (~lost & F.col("truncated")).alias("truncated"),
        F.char(F.lit(ord(letter(0, 0))) + 3 * F.col("role_number")
               + F.when(lost, LOST).when(F.col("truncated"), TRUNCATED).otherwise(FINE)).alias("letter"))
    judged = materialize(judged, "conversation_repair")

    def joined(order: str, value: str):
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")

    parts = materialize(judged.groupBy("conv_id", F.floor((F.col("depth") - 1) / RULE_TURNS).alias("part"))
                        .agg(joined("depth", "letter").alias("letters")), "conversation_repair")
    rules = learn_rules(parts.groupBy("letters").agg(F.count(F.lit(1)).alias("n")))
    repairs = materialize(_repair(parts.groupBy("conv_id").agg(joined("part", "letters").alias("letters")), rules),
                          "conversation_repair")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    reports = counts.join(repairs.drop("letters"), "conv_id")

    # A turn that stays is the first with its role and text, so these find it.
    kept = _edited(repairs).join(judged.select("conv_id", "depth", "a", "b"), ["conv_id", "depth"], "left")
    texts = said(turns).groupBy("conv_id", "a", "b").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    return reports, kept.join(texts, ["conv_id", "a", "b"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
