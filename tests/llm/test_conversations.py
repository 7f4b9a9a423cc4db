import random
import re
from itertools import product

from sparsvm.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int"


def _repairs(rows):
    """Every way to edit the rows with up to two inserts between them: cost, edits and lines."""
    ways = [(0, "", ())]
    seen = set()
    for role, text in [*rows, (None, None)]:
        inserts = [(2 * n, "I" * n, turns) for n in range(3) for turns in product(("user:", "assistant:"), repeat=n)]
        edits = [(0, "", ())]
        if role is not None:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            edits = [(3, "D", ())]
            if end and (role, text) not in seen:
                cut = end[-1] not in ".!?"
                edits += [(cut, "K", (f"{role}:{text}",))] + [(2 + cut, "R", (f"{r}:{text}",)) for r in ("user", "assistant")]
            seen.add((role, text))
        ways = [(a + b + c, x + y + z, p + q + r) for a, x, p in ways for b, y, q in inserts for c, z, r in edits if a + b + c < 14]
    return [w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in w[2]))]


def test_repairs_equal_the_best_of_all_edits(spark):
    """Made-up conversations of up to three turns, with every kind of fault."""
    rng = random.Random(8)
    texts, roles = ["Yes.", "No?", "well", " \t", "So! \n"], ["user", "assistant", "system", "tool"]
    chats = [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for _ in range(60)]
    rows = [(i, n, *turn, "x", 1) for i, chat in enumerate(chats) for n, turn in enumerate(chat)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, chat in enumerate(chats):
        cost, audit, lines = min(_repairs(chat))
        assert (found[i].cost, found[i].audit, found[i].repaired) == (cost, audit, "\n".join(lines)), chat


def test_faults_are_counted_once_a_row(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 3, None, "Yes."), (1, 7, "assistant", None),
        (2, None, "user", "Hi."), (None, 4, "user", "Hi."), (None, 5, "assistant", "Ho."),
    ]
    rows = [(*r, "x", 1) for r in rows]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (5, 1, 1, 1, 3)
    assert (first.audit, first.cost, first.repaired) == ("KKDRD", 9, "system:Be kind.\nuser:Hi\nassistant:Yes.")
    assert (found[2].gaps, found[2].audit, found[2].repaired) == (0, "KI", "user:Hi.\nassistant:")
    assert found[None].audit == "KK"
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_share_their_ends(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(20000)]
    rows = [(c, i, *turn, "x", 1) for c, begin in ((1, 0), (2, 1), (3, 1000)) for i, turn in enumerate(turns) if i >= begin]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[c].audit for c in (1, 2, 3)] == ["K" * 20000, "I" + "K" * 19999, "K" * 19000]
