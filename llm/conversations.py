"""Repair of conversations with blank, repeated, cut-off or misplaced turns.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that make one so depend on its signature alone: one letter
for each turn's role and fault. Two conversations whose signatures end alike need the same edits
from there on. So the distinct signatures of all conversations are read from their ends, as
an acyclic automaton in which every common suffix is one node, and each node's cost-to-go and
best next edit are found once for each state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.components import stored

#: Letters of an edit, in the order that decides between equally cheap ones, with their costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST = 3, 2, 2
#: What a cut-off turn costs unless it is deleted.
TRUNCATED_COST = 1
#: The letter in a signature of a blank or repeated turn, which has to go.
MUST_GO = "x"

_WHITE = " \t\n\v\f\r"
_NEVER = 1 << 60
# States of the grammar: at the start, and after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER,
         ("u", _ASSISTANT): _USER, ("a", _USER): _ASSISTANT}
#: The state after the only turn that may be written in each state.
_WRITTEN = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


class Node(NamedTuple):
    """A suffix of signatures: for each grammar state, the least cost and the next edit."""
    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _node(options: list[dict[str, int]]) -> Node:
    """Choose each state's edit, where inserting leads to another state of the same node."""
    costs = [min(own.values(), default=_NEVER) for own in options]
    for _ in options:
        costs = [min(cost, INSERT_COST + costs[_WRITTEN[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state, own in enumerate(options):
        own = own | {INSERT: INSERT_COST + costs[_WRITTEN[state]]}
        edits.append(min(edit for edit, cost in own.items() if cost == costs[state]))
    return Node(tuple(costs), tuple(edits))


#: The common end of all signatures, where a sound conversation may stop.
END = _node([{"": 0} if state in (_START, _ASSISTANT) else {} for state in range(4)])


def node_before(letter: str, rest: Node) -> Node:
    """The node of a turn's letter followed by a known suffix."""
    options = []
    late = TRUNCATED_COST if letter.isupper() else 0
    for state in range(4):
        own = {DELETE: DELETE_COST + rest.costs[state]}
        if letter != MUST_GO:
            own[REROLE] = REROLE_COST + late + rest.costs[_WRITTEN[state]]
            if (after := _KEPT.get((letter.lower(), state))) is not None:
                own[KEEP] = late + rest.costs[after]
        options.append(own)
    return _node(options)


def _edits(signature: str, nodes: list[Node]) -> list[dict]:
    """The edits from the start of a signature on; ``nodes[n]`` is the node of its last n letters."""
    state, row, found = _START, 0, []
    while edit := nodes[len(signature) - row].edits[state]:
        role = None
        if edit == KEEP:
            state = _KEPT[signature[row].lower(), state]
        elif edit != DELETE:
            state = _WRITTEN[state]
            role = _ROLES[state]
        row += edit != INSERT
        found.append({"edit": edit, "new_role": role, "row_no": None if edit == INSERT else row})
    return found


_EDITS = pa.list_(pa.struct([("edit", pa.string()), ("new_role", pa.string()), ("row_no", pa.int32())]))


def _repair_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and edits of signatures that come sorted by their reversed letters.

    Neighbours share the longest possible suffix, so only the nodes of one signature are held.
    """
    nodes, before = [END], ""
    for batch in batches:
        costs, edits = [], []
        for signature in batch.column(0).to_pylist():
            same = 0
            while same < min(len(before), len(signature)) and before[-same - 1] == signature[-same - 1]:
                same += 1
            del nodes[same + 1:]
            for letter in reversed(signature[:len(signature) - same]):
                nodes.append(node_before(letter, nodes[-1]))
            before = signature
            costs.append(nodes[-1].costs[_START])
            edits.append(_edits(signature, nodes))
        yield pa.record_batch({"signature": batch.column(0), "cost": pa.array(costs, pa.int64()),
                               "edits": pa.array(edits, _EDITS)})


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns in order, with their first fault and their letter in the signature."""
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("row_no")
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("row_no", F.row_number().over(in_order))
            .withColumn("illegal", ~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"))
            .withColumn("fault", F.when(last == "", "blank")
                        .when(F.row_number().over(alike) > 1, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated"))
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that make each conversation sound, and apply them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    conversation's turns are read by ``turn`` (nulls first), those of one number by role and
    text. A null role or text counts as empty, and the turns without a ``conv_id`` are one
    conversation. Roles are told apart by their first letter; any but s, u and a is out of place.

    A turn's first fault counts: ``blank``; ``duplicate``, if an earlier turn has its role and
    text; ``truncated``, if its last character isn't one of ``.!?``. Blank and repeated turns must be
    deleted. Of equally cheap repairs, the one whose edits spell the least word is taken.

    Returns two tables. The first has a row per conversation: ``conv_id``; ``gaps``, the turn
    numbers missing between the first and the last; the counts ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` (neighbours whose roles don't follow each other); ``cost``; and ``audit``, the
    edits' letters (Keep, Rerole, Delete, Insert) in order. The second has the repaired turns:
    ``conv_id``, ``position``, ``edit``, ``role``, ``text``.

    A conversation's turns are numbered in one task, which spills to disk when it has to; its
    signature and edits have to fit into a row.
    """
    numbered = stored(_numbered(turns), "turns")
    count = lambda condition: F.count_if(condition).cast("long")
    conversations = stored(numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_no", "letter"))),
                                 lambda x: x["letter"]), "").alias("signature")), "conversations")
    repairs = stored(
        conversations.select("signature").distinct().orderBy(F.reverse("signature"))
        .mapInArrow(_repair_signatures, "signature string, cost long, "
                    "edits array<struct<edit:string,new_role:string,row_no:int>>"), "repairs")
    repaired = conversations.join(repairs, "signature")
    edits = (repaired.select("conv_id", F.posexplode("edits").alias("position", "done"))
             .select(F.col("conv_id").alias("of"), "position", "done.*").where(F.col("edit") != DELETE))
    kept = edits.join(numbered.select("conv_id", F.col("row_no").alias("at"), "role", "text"),
                      F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("row_no") == F.col("at")), "left")
    return (repaired.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                            F.array_join("edits.edit", "").alias("audit")),
            kept.select(F.col("of").alias("conv_id"), "position", "edit",
                        F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
