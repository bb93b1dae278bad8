"""Repaired conversations against a search over all edits, and small ones worked by hand. All turns are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import conversation_repair as repair
from lapsewatch.llm import edit_lattice

LETTERS = "suaxSUA-_"


def _price(turns: str, audit: str) -> int | None:
    """What a list of edits costs; None if it is not allowed."""
    roles, cost, at = "", 0, 0
    for edit in audit:
        new = "a" if roles.endswith("u") else "u"
        if edit == "I":
            roles, cost = roles + new, cost + 3
            continue
        if at == len(turns):
            return None
        turn, at = turns[at], at + 1
        if edit == "D":
            cost += 4
        elif turn == "x" or (edit == "K" and turn in "-_"):
            return None
        else:
            cost += 3 * (turn in "SUA_") + 3 * (edit == "R")
            roles += turn.lower() if edit == "K" else new
    return cost if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else None


def _every_edit(turns: str) -> tuple[int, str]:
    found = []
    for length in range(len(turns) + 3):
        for edits in itertools.product("DIKR", repeat=length):
            cost = _price(turns, "".join(edits))
            if cost is not None:
                found.append((cost, "".join(edits)))
    return min(found)


def test_cheapest_edits_against_all_edits():
    rng = random.Random(1)
    short = ["".join(t) for n in range(3) for t in itertools.product(LETTERS, repeat=n)]
    for turns in short + ["".join(rng.choices(LETTERS, k=rng.choice([3, 4]))) for _ in range(60)]:
        assert edit_lattice.repair(turns) == _every_edit(turns), turns


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    rng = random.Random(2)
    conversations = ["".join(rng.choices(LETTERS, k=40)) for _ in range(40)]
    whole = [edit_lattice.repair(turns) for turns in conversations]
    monkeypatch.setattr(edit_lattice, "BLOCK", 7)
    assert [edit_lattice.repair(turns) for turns in conversations] == whole
    assert edit_lattice.repair("ua" * 5_000) == (0, "K" * 10_000)


CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")],
    2: [(0, "user", "One."), (0, "user", "One."), (3, "assistant", "cut off"), (None, "user", " \t")],
    3: [(0, None, None)],
    4: [(5, "user", "Is it?\n"), (6, "user", "It is."), (8, "tool", "x" * 200_000 + ".")],
}


@pytest.fixture(scope="module")
def table(spark):
    rows = [(conv, turn, role, text, "other") for conv, turns in CONVERSATIONS.items() for turn, role, text in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(5)


def test_plans(table):
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.plan_repairs(table).collect()}
    # turns, gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found[1] == (3, 0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (4, 2, 1, 1, 1, 2, 11, "DKDK")
    assert found[3] == (1, 0, 1, 0, 0, 0, 4, "D")
    assert found[4] == (3, 1, 0, 0, 0, 2, 6, "KIKR")


def test_repaired_turns(table):
    turns = repair.repaired_turns(table, repair.plan_repairs(table)).orderBy("conv_id", "position").collect()
    found = {c: [(r["role"], r["text"], r["edit"]) for r in turns if r["conv_id"] == c] for c in CONVERSATIONS}
    assert found[1] == [("system", "Be brief.", "K"), ("user", "Why?", "K"), ("assistant", "So.", "K")]
    assert found[2] == [("user", "One.", "K"), ("assistant", "cut off", "K")]
    assert found[3] == []
    assert found[4] == [("user", "Is it?\n", "K"), ("assistant", "", "I"), ("user", "It is.", "K"), ("assistant", "x" * 200_000 + ".", "R")]


def test_real_conversations_are_well_formed_afterwards(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    plans = repair.plan_repairs(rows)
    assert plans.count() == rows.select("conv_id").distinct().count()
    assert plans.agg(F.sum("n_turns")).first()[0] == rows.count()
    left = repair.repaired_turns(rows, plans).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "role"))).alias("t"))
    for r in left.collect():
        assert re.fullmatch("s?(ua)+", "".join(t["role"][0] for t in r["t"]))


def test_empty_table_and_text_ids(spark, table):
    assert repair.plan_repairs(table.limit(0)).count() == 0
    assert repair.repaired_turns(table.limit(0), repair.plan_repairs(table.limit(0))).count() == 0
    named = table.withColumn("conv_id", F.concat(F.lit("c"), "conv_id"))
    assert {r["conv_id"] for r in repair.plan_repairs(named).collect()} == {"c1", "c2", "c3", "c4"}
