"""Repair of damaged conversations at the least cost.

Turns can be blank, repeated, broken off, missing or given to the wrong speaker.
``plan_repairs`` counts these faults and finds the cheapest edits that make each
conversation well-formed (see ``edit_lattice``); ``repaired_turns`` carries them out.

Both stream over turns that Spark has dealt by conversation and sorted. Only one
letter for each turn of the conversation at hand is held, never its texts, so
a conversation of any length fits. Turns are taken in order of ``turn``, nulls
first; turns that share a number in order of role and a digest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm import edit_lattice
from lapsewatch.llm.edit_lattice import DELETE, INSERT, KEEP

BLANKS = r"\x20\x09-\x0D"
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
PLAN = "conv_id {id}, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id {id}, position long, role string, text string, edit string"
BATCH_CHARS = 1 << 22


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns that are read, nulls of role and text as empty, and what orders turns of one number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _fault(text: Column, again: Column) -> Column:
    """A turn's first fault: b(lank), d(uplicate), t(runcated), or empty."""
    ended = text.rlike(rf"[.!?][{BLANKS}]*\z")
    return F.when(~text.rlike(f"[^{BLANKS}]"), "b").when(again, "d").when(~ended, "t").otherwise("")


def _in_conversations(rows: DataFrame, *order: Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _plan(conv_id, turns: list) -> tuple:
    """One conversation's faults and cheapest edits, from (number, role initial, fault) of each turn."""
    numbers = {number for number, _, _ in turns if number is not None}
    initials, faults = [i for _, i, _ in turns], [f for _, _, f in turns]
    letters = ("x" if f in ("b", "d") else (i.upper() if i != "-" else "_") if f == "t" else i for i, f in zip(initials, faults))
    cost, audit = edit_lattice.repair("".join(letters))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))
    return conv_id, len(turns), gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit


def _plans(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, turns = None, []
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and conv_id != held:
                done.append(_plan(held, turns))
                turns = []
            held = conv_id
            turns.append(turn)
        yield _batch(done, schema)
    if turns:
        yield _batch([_plan(held, turns)], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(ddl: str, conversations: DataFrame) -> tuple[str, pa.Schema]:
    """A result's columns for Spark and for Arrow, with the conversation ids' own type."""
    ddl = ddl.format(id=dict(conversations.dtypes)["conv_id"])
    kinds = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return ddl, pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` (role and text as
    in an earlier turn) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end) each
    turn's first fault, and ``illegal`` neighbours whose roles do not follow each
    other. ``audit`` has a letter for each edit in order: K(eep), R(erole),
    D(elete), I(nsert). Blank and duplicate turns are always deleted.

    Needs ``conv_id`` (a whole number or a string), ``turn``, ``role`` and ``text``;
    other columns are ignored. A null text is blank and a null role none. An empty
    table gives no rows.
    """
    ddl, schema = _schema(PLAN, conversations)
    rows = _turns(conversations)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    # Texts are reduced to their faults before turns are dealt.
    seen = rows.select("conv_id", "turn", "role", "digest", initial.alias("initial"), _fault(F.col("text"), F.lit(False)).alias("fault"))
    seen = seen.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    fault = F.when((F.col("fault") != "b") & F.col("again"), "d").otherwise(F.col("fault"))
    ordered = seen.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(lambda batches: _plans(batches, schema), ddl)


class _Editor:
    """Carries out the edits of one conversation, turn by turn."""

    def __init__(self, conv_id, audit: str) -> None:
        self.conv_id, self.audit, self.next = conv_id, audit, 0
        self.state, self.position = edit_lattice.START, 0

    def _written(self, role: str, text: str, edit: str) -> tuple:
        self.state = edit_lattice.AFTER[self.state][role[0]]
        self.position += 1
        return self.conv_id, self.position, role, text, edit

    def inserted(self) -> Iterator[tuple]:
        """The new turns due before the next one that is read."""
        while self.audit[self.next : self.next + 1] == INSERT:
            self.next += 1
            yield self._written(ROLES[edit_lattice.wanted(self.state)], "", INSERT)

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.next]
        self.next += 1
        if edit != DELETE:
            yield self._written(role if edit == KEEP else ROLES[edit_lattice.wanted(self.state)], text, edit)


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each conversation's first row has its edits; its turns follow."""
    editor, done, size = None, [], 0
    for batch in batches:
        for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                done += editor.inserted() if editor else ()
                editor = _Editor(conv_id, audit)
                continue
            done += editor.edited(role, text)
            size += len(text)
            if size > BATCH_CHARS:
                yield _batch(done, schema)
                done, size = [], 0
    done += editor.inserted() if editor else ()
    yield _batch(done, schema)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``position`` (from 1), ``role``, ``text`` and the ``edit`` that made each.

    ``plans`` are those of ``plan_repairs`` over the same rows. Turns of a
    conversation come one after another in one partition.
    """
    ddl, schema = _schema(TURNS, conversations)
    edits = plans.select("conv_id", "audit").withColumns({name: F.lit(None).cast(kind) for name, kind in {"turn": "long", "role": "string", "text": "string", "digest": "string"}.items()})
    both = edits.unionByName(_turns(conversations).withColumn("audit", F.lit(None).cast("string")))
    ordered = _in_conversations(both, F.col("audit").isNull(), F.asc_nulls_first("turn"), F.col("role"), F.col("digest"))
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(lambda batches: _repaired(batches, schema), ddl)
