import heapq
import random

import pytest

from countertrends.llm import conversation_repair, edit_search
from countertrends.llm.conversation_repair import repair_conversations, repair_summaries, row_faults
from countertrends.llm.edit_search import cheapest_edits


def uniform_cost_search(rows):
    """The cheapest edits, and the first in ASCII order of these, without bounds or estimates."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        role = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, edits + "I", at, role))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if rows[at] != "x":
                cut_off = 3 if rows[at] in "SUA!" else 0
                heapq.heappush(queue, (cost + 3 + cut_off, edits + "R", at + 1, role))
                if rows[at].lower() == role or (rows[at].lower() == "s" and not last):
                    heapq.heappush(queue, (cost + cut_off, edits + "K", at + 1, rows[at].lower()))


@pytest.mark.parametrize("block", [2, 48])
def test_edits_equal_uniform_cost_search(monkeypatch, block):
    monkeypatch.setattr(edit_search, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(2000):
        rows = "".join(rng.choice("suaSUA?!xuauaua") for _ in range(rng.randrange(11)))
        assert cheapest_edits(rows) == uniform_cost_search(rows), rows


# Made-up turns: conv_id, turn, role, text.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 0, "system", "Be kind."), (2, 1, "user", "Hi."), (2, 3, "user", "Hi."), (2, 4, None, "Cut of"), (2, 5, "user", None),
    (None, None, "user", "Well?"), (3, 0, "tool", " \n"),
]
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_edits_and_summaries(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], f"{SCHEMA}, fault string")
    edits = repair_conversations(turns)
    found = {}
    for r in sorted(edits.collect(), key=lambda r: (str(r.conv_id), r.step)):
        found.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text))
    assert found == {
        1: [("K", None, "user", "Hi."), ("K", None, "assistant", "Hello!")],
        2: [("K", None, "system", "Be kind."), ("K", None, "user", "Hi."), ("D", "duplicate", None, "Hi."),
            ("R", "truncated", "assistant", "Cut of"), ("D", "blank", None, None)],
        None: [("K", None, "user", "Well?"), ("I", None, "assistant", "")],
        3: [("D", "blank", None, " \n")],
    }
    sums = {r.conv_id: tuple(r)[1:8] for r in repair_summaries(edits).collect()}
    assert sums == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 1, 1, 1, 3, 14, "KKDRD"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 1, 0, 0, 0, 4, "D")}
    assert repair_summaries(repair_conversations(turns.limit(0))).collect() == []


def test_long_conversation_spills_and_keeps_its_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", 10_000)
    rows = spark.range(25_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text")
    batches = row_faults(rows).toArrow().to_batches(max_chunksize=1000)
    found = [row for batch in conversation_repair._repair(iter(batches)) for row in batch.to_pylist()]
    assert [r["text"] for r in found] == [f"Line {i}." for i in range(25_000)]
    assert {r["edit"] for r in found} == {"K"} and [r["step"] for r in found] == list(range(25_000))
