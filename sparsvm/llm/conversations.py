"""Repair the structure of chat conversations with the fewest and mildest edits.

A repaired conversation has turns of user and assistant in pairs, with at most one system
turn in front. Each conversation becomes a signature, one letter for each turn's role and
fault. Signatures with the same end share the nodes of one automaton, built from the end:
a node stands for the turns from some point on. For each node and state of the grammar the
lowest cost to go and the first edit of the best repair are found once, for all
conversations that end this way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm.llm.common import SPACES, stored

# Costs of edits: keep a turn, give it another role, delete it, insert an empty turn.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1  # cost of a truncated turn that stays
# States of the grammar: at the start, after a system, a user and an assistant turn.
NAMES = {"s": "system", "u": "user", "a": "assistant"}
AFTER = {"s": 1, "u": 2, "a": 3}
WANTED = "uuau"  # the role that each state takes next; the start takes s too
COMPLETE = (0, 3)  # states in which a conversation may end
MUST_GO = "-"  # signature of a blank or duplicate turn


class Step(NamedTuple):
    """The cheapest way on from a node and state; of equal ones that with the least letter."""

    cost: int
    edit: str
    state: int  # the state after the edit


def _with_inserts(steps: list[Step]) -> list[Step]:
    """Let every state insert the turn it wants, up to a whole pair."""
    best = steps
    for _ in range(3):
        inserts = [Step(COSTS["I"] + best[AFTER[role]].cost, "I", AFTER[role]) for role in WANTED]
        best = [min(pair) for pair in zip(steps, inserts)]
    return best


def _last_node() -> list[Step]:
    """The node behind the last turn."""
    return _with_inserts([Step(0 if state in COMPLETE else 1 << 60, "", state) for state in range(4)])


def _node(turn: str, after: list[Step]) -> list[Step]:
    """The node of the conversations that start with `turn` and go on like the node `after`."""
    steps = []
    for state, wanted in enumerate(WANTED):
        choices = [Step(COSTS["D"] + after[state].cost, "D", state)]
        if turn != MUST_GO:
            role, extra = turn.lower(), TRUNCATED * turn.isupper()
            if role == wanted or (state == 0 and role == "s"):
                choices.append(Step(COSTS["K"] + extra + after[AFTER[role]].cost, "K", AFTER[role]))
            choices.append(Step(COSTS["R"] + extra + after[AFTER[wanted]].cost, "R", AFTER[wanted]))
        steps.append(min(choices))
    return _with_inserts(steps)


def _audit(nodes: list[list[Step]]) -> str:
    """The edits of the best repair, following the steps from the first turn's node on."""
    edits, place, state = [], len(nodes) - 1, 0
    while edit := nodes[place][state].edit:
        edits.append(edit)
        state = nodes[place][state].state
        place -= edit != "I"
    return "".join(edits)


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that are written from the end and sorted.

    Neighbours share the longest ends, so the nodes of the last signature are all that
    needs to be held, and no node is computed twice.
    """
    last, nodes = "", [_last_node()]
    for batch in batches:
        costs, audits = [], []
        for reverse in batch.column("reverse").to_pylist():
            shared = len(commonprefix([last, reverse]))
            del nodes[shared + 1 :]
            for turn in reverse[shared:]:
                nodes.append(_node(turn, nodes[-1]))
            last = reverse
            costs.append(nodes[-1][0].cost)
            audits.append(_audit(nodes))
        yield pa.RecordBatch.from_arrays([batch.column("reverse"), pa.array(costs), pa.array(audits)], ["reverse", "cost", "audit"])


def _judged(turns: list[dict]) -> dict:
    """Faults of a conversation's turns, and its signature written from the end."""
    signature, seen, faults = [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn in turns:
        content, text = (turn["role"], turn["text"]), turn["text"].rstrip(SPACES)
        initial = turn["role"][:1] if turn["role"][:1] in NAMES else "x"
        fault = "blank" if not text else "duplicate" if content in seen else "truncated" if text[-1] not in ".!?" else None
        seen.add(content)
        if fault:
            faults[fault] += 1
        signature.append(initial if fault is None else initial.upper() if fault == "truncated" else MUST_GO)
    initials = [t["role"][:1] for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "reverse": "".join(reversed(signature)),
    }


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
TURNS = "turns array<struct<turn: long, role: string, text: string>>"


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_judged(turns) for turns in batch.column("turns").to_pylist()]
        columns = {n: pa.array([f[n] for f in found], pa.int64()) for n in COUNTS}
        columns["reverse"] = pa.array([f["reverse"] for f in found], pa.string())
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("conv_id", "turns")} | columns)


def _edited(turns: list[dict], audit: str) -> str:
    """The repaired conversation, one `role:text` for each turn."""
    left, state, lines = iter(turns), 0, []
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else NAMES[WANTED[state]]
        lines.append(f"{role}:{turn['text']}")
        state = AFTER[role[0]]
    return "\n".join(lines)


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist())
        repaired = pa.array([_edited(turns, audit) for turns, audit in pairs], pa.string())
        yield batch.drop_columns(["turns"]).append_column("repaired", repaired)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that mend it.

    turns needs conv_id, turn, role and text; further columns are ignored. A
    conversation's rows are taken by turn, those without turn first, and rows of one turn by
    role and text. A null role or text counts as one space, a null conv_id as a conversation.

    A row has at most one fault: blank, duplicate (role and text came before) or truncated
    (doesn't end in a full stop, exclamation or question mark). Blank and duplicate rows
    must go. K keeps a row (0), R makes it a user or assistant turn (2), D deletes it (3) and
    I inserts an empty turn (2); a truncated row that stays adds 1. Of equally cheap repairs
    the one with the least letters counts. Returns, per conversation: conv_id; gaps
    (missing turn numbers), blank, duplicate, truncated; illegal (neighbours whose roles
    can't follow each other); cost; audit (the edits in order) and repaired, the rows as
    `role:text`. An empty table gives no rows. A conversation's rows come together in one
    task, as its repaired text is one value.
    """
    space = F.lit(" ")
    row = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    counts = ", ".join(f"{n} long" for n in COUNTS)
    judged = stored(whole.mapInArrow(_judge, f"conv_id long, {TURNS}, {counts}, reverse string"), "judged-conversations")
    signatures = judged.select("reverse").distinct().repartitionByRange("reverse").sortWithinPartitions("reverse")
    audits = stored(signatures.mapInArrow(_audits, "reverse string, cost long, audit string"), "audits")
    edited = judged.join(audits, "reverse").select("conv_id", "turns", *COUNTS, "cost", "audit")
    return edited.mapInArrow(_edit, f"conv_id long, {counts}, cost long, audit string, repaired string")
