"""Repaired conversations against a search through all sequences of edits."""

import heapq
import random
from collections import defaultdict

from llm.conversations import repair_conversations

WHITE = " \t\n\v\f\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """(counts of faults and illegal neighbours, cost, audit, repaired turns) of [(turn, role, text)]."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        seen = any((role, text) == other[1:] for other in rows[:i])
        last = text.strip(WHITE)[-1:]
        faults.append("blank" if not last else "duplicate" if seen else "truncated" if last not in ".!?" else None)
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return (gaps, *counts, illegal, cost, audit), list(out)
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last] and audit[-3:] != "III":
                heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], out + ((role, ""),)))
        if i == len(rows):
            continue
        _, own, text = rows[i]
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
        if faults[i] in ("blank", "duplicate"):
            continue
        late = faults[i] == "truncated"
        for edit, role, price in (("K", own, 0), ("R", "user", 2), ("R", "assistant", 2)):
            if role[:1] and role[0] in FOLLOWS[last]:
                heapq.heappush(heap, (cost + price + late, audit + edit, i + 1, role[0], out + ((role, text),)))


def repaired(df):
    found, turns = repair_conversations(df)
    texts = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r.position):
        texts[r.conv_id].append((r.role, r.text))
    return {r.conv_id: (tuple(r)[1:], texts[r.conv_id]) for r in found.collect()}


def test_same_as_a_search_through_all_edits(spark):
    # Made-up chat turns.
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Well", " \n", "", "So? \t"]
    rows = [(conv, pick.choice([None, 1, 2, 4, 7]), pick.choice(roles[:3] * 3 + roles), pick.choice(texts))
            for conv in range(250) for _ in range(pick.randrange(7))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plain = defaultdict(list)
    for conv, *turn in rows:
        plain[conv].append(tuple(turn))
    assert repaired(df) == {conv: plain_repair(own) for conv, own in plain.items()}


def test_odd_rows_and_a_long_conversation(spark):
    # Made-up chat turns.
    rows = [(None, None, None, None, "x"), (None, 1, "user", "Hi.", None), (7, 1, "user", "Hi.", None)]
    rows += [(8, i, ["user", "assistant"][i % 2], f"Turn {i}.", None) for i in range(3001)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, signature string")
    found = repaired(df)
    assert found[None] == ((0, 1, 0, 0, 1, 5, "DKI"), [("user", "Hi."), ("assistant", "")])
    assert found[7] == ((0, 0, 0, 0, 0, 2, "KI"), [("user", "Hi."), ("assistant", "")])
    assert found[8][0] == (0, 0, 0, 0, 0, 2, "K" * 3001 + "I") and len(found[8][1]) == 3002


def test_empty_table(spark):
    assert repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == {}
