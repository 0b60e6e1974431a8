"""Conversation repair against a search without cuts or bounds; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from starload.llm import conversations


def _cheapest(turns):
    """Cost, letters and turns of the best repair, by Dijkstra's method; turns are (role, text, fault)."""
    queue, done = [(0, "", 0, 0, ())], set()
    after = {0: "su", 1: "u", 2: "a", 3: "u"}  # start, system, user, assistant
    number = {"s": 1, "u": 2, "a": 3}
    while True:
        cost, letters, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, letters, out
        due = after[state][-1]
        role = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(queue, (cost + 3, letters + "I", at, number[due], (*out, f"{role}:")))
        if at < len(turns):
            was, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * (fault == "truncated")
                heapq.heappush(queue, (more + 3, letters + "R", at + 1, number[due], (*out, f"{role}:{text}")))
                if was[:1] and was[:1] in after[state]:
                    heapq.heappush(queue, (more, letters + "K", at + 1, number[was[:1]], (*out, f"{was}:{text}")))


def _expected(rows):
    rows = [(turn, *(" " if x is None else x for x in rest)) for turn, *rest in rows]
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        kept = text.strip(" \t\n\v\f\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows if r[0] is not None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, letters, out = _cheapest(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_search_by_stretches_finds_the_best_repair(spark):
    draw, rows = random.Random(11), {}
    for conv in range(3000):
        turn, rows[conv] = 0, []
        for k in range(draw.randint(1, 9) if conv else 300):
            turn += draw.choice([1, 1, 1, 1, 0, 3])
            role = draw.choice([["user", "assistant"][k % 2]] * 6 + ["system", "user", "assistant", None, "tool", ""])
            text = draw.choice([f"{conv} {k}."] * 5 + ["Yes.\n", "no", f"cut {k}", "", " \v", None, "é?", "a. "])
            rows[conv].append((draw.choice([turn] * 9 + [None]), role, text))
    flat = [(conv, *r, "x", 0) for conv, turns in rows.items() for r in turns]
    turns = spark.createDataFrame(flat, "conv_id int, turn int, role string, text string, fault string, cost int").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_conversations(turns).collect()}
    for conv, turns in rows.items():
        assert got[conv] == _expected(turns), conv


def test_an_empty_table_gives_an_empty_result(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.repair_conversations(turns).count() == 0
