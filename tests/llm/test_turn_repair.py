"""Repairs of conversations against trying every combination of edits."""

import random
import re
from itertools import product

import pytest

from dqsieve.llm import turn_repair
from dqsieve.llm.turn_repair import parse, repair, side_by_side, whole_repair

SOUND = re.compile("(s?(ua)+)?")


def every_repair(kinds):
    """Cost and edits of the cheapest repair, by trying all with at most two insertions at a place."""
    places = [("", 0, ""), ("u", 5, "I"), ("a", 5, "I"), ("ua", 10, "II"), ("au", 10, "II")]
    turns = []
    for kind in kinds:
        more = 5 if kind.isupper() or kind == "!" else 0
        kept = [(kind.lower() if kind.isalpha() else "?", more, "K"), ("u", 1 + more, "R"), ("a", 1 + more, "R")]
        turns.append([("", 2, "D"), *([] if kind == "x" else kept)])
    options = [places, *(o for turn in turns for o in (turn, places))]
    return min((sum(c for _, c, _ in way), "".join(e for *_, e in way)) for way in product(*options)
               if SOUND.fullmatch("".join(r for r, *_ in way)))


def test_cheapest_repair_of_short_conversations():
    for size in (1, 2):
        for kinds in map("".join, product("suaUAS?!x", repeat=size)):
            assert whole_repair([parse(kinds)]) == every_repair(kinds), kinds
    draw = random.Random(2)
    for _ in range(12):
        kinds = "".join(draw.choices("suaUx?", k=3))
        assert whole_repair([parse(kinds)]) == every_repair(kinds), kinds


def test_stretches_can_be_cut_anywhere():
    draw = random.Random(4)
    for _ in range(200):
        kinds = "".join(draw.choices("suaSUA?!x", k=draw.randint(2, 40)))
        cut = draw.randint(1, len(kinds) - 1)
        assert side_by_side(parse(kinds[:cut]), parse(kinds[cut:])) == parse(kinds)


# Made-up chat turns: conversation, number, role, text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "What?"), (2, 1, "user", "What?"), (2, 4, "assistant", "This."), (2, 5, "user", "and"),
    (3, None, None, "Who?"), (3, 1, "assistant", None), (3, 1, "assistant", "Me. \n"), (3, 1, "assistant", "Me. \n"),
    (4, 7, "tool", "\t"), (None, 0, "assistant", "No id."),
]


@pytest.mark.parametrize("size", [256, 1, 2])
def test_faults_and_repairs(spark, monkeypatch, size):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", size)
    rows = spark.createDataFrame([(*t, "k") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    repairs, turns = repair(rows)
    found = {r.conv_id: tuple(r)[1:-1] for r in repairs.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDKD"), 3: (0, 1, 1, 0, 3, 5, "RDKD"),
        4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D")}
    texts = {}
    for t in sorted(turns.collect(), key=lambda t: t.place):
        texts.setdefault(t.conv_id, []).append(f"{t.place} {t.role}:{t.text}")
    assert texts == {1: ["-1 system:Be brief.", "0 user:Hi!", "1 assistant:Hello."], 2: ["0 user:What?", "1 assistant:This."],
                     3: ["0 user:Who?", "1 assistant:Me. \n"]}


def test_long_conversation_and_no_conversation(spark):
    rows = spark.range(30_000).selectExpr("7 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "id || '.' text")
    repeats = rows.where("turn = 5").selectExpr("conv_id", "turn", "role", "explode(array_repeat(text, 2000)) text")
    repairs, turns = repair(rows.union(repeats))
    found = repairs.drop("cuts").first()
    assert (found.gaps, found.duplicate, found.illegal, found.cost) == (0, 2000, 2000, 4000)
    assert found.audit == "K" * 6 + "D" * 2000 + "K" * 29_994
    assert turns.count() == 30_000 and turns.where("text <> place || '.'").count() == 0
    repairs, turns = repair(rows.limit(0))
    assert repairs.count() == turns.count() == 0
