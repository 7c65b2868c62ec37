"""Conversation repair against trying every edit. All turns are made up for the test."""

import hashlib
import itertools
import random

from masterbridge.llm.conversations import Costs, audit_conversations, repair_conversations

LAST = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(LAST)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return out


def sound(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def cheapest(turns, costs, inserts=0):
    """Every way to keep, change, delete and insert, by cost and then letters."""
    found = []
    options = []
    for (role, text), fault in zip(turns, faults(turns), strict=True):
        extra = costs.keep_truncated if fault == "truncated" else 0
        ways = [("D", costs.delete, None)]
        if fault not in ("blank", "duplicate"):
            ways += [("K", extra, (role, text))] + [("R", extra + costs.rerole, (r, text)) for r in ("user", "assistant")]
        options.append(ways)
    slots = list(itertools.product(range(len(turns) + 1), ("user", "assistant")))
    for added in itertools.chain.from_iterable(itertools.combinations_with_replacement(slots, n) for n in range(inserts + 1)):
        for ways in itertools.product(*options):
            for order in set(itertools.permutations(added)):
                if [a for a, _ in order] != sorted(a for a, _ in order):
                    continue
                edits = []
                for i in range(len(turns) + 1):
                    edits += [("I", costs.insert, (r, "")) for at, r in order if at == i]
                    edits += [ways[i]] if i < len(turns) else []
                kept = [e[2] for e in edits if e[2]]
                if sound("".join(r[:1] if r[:1] else "-" for r, _ in kept)):
                    found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits), "\n".join(f"{r}:{t}" for r, t in kept)))
    return min(found)


def made_up(rng, n):
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No!\n", "so and", " \t", "", "Why?", "One. Two", f"Line {rng.random()}."])) for _ in range(n)]


def check(spark, costs, inserts, longest):
    rng = random.Random(4)
    convs = {i: made_up(rng, rng.randint(1, longest)) for i in range(60)}
    rows = [(c, t, role, text, "x", 1) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, left int")
    got = {r.conv_id: r for r in audit_conversations(table, costs).collect()}
    assert got.keys() == convs.keys()
    repaired = {}
    for r in repair_conversations(table, costs).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for c, turns in convs.items():
        cost, audit, text = cheapest(turns, costs, inserts)
        f = faults(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert (got[c].cost, got[c].audit) == (cost, audit), turns
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(repaired.get(c, [])) == text
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(f.count, ("blank", "duplicate", "truncated")))
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs) and got[c].gaps == 0


def test_cheapest_repair(spark):
    check(spark, Costs(), 0, 6)


def test_cheapest_repair_when_inserting_is_cheap(spark):
    check(spark, Costs(rerole=3, delete=4, insert=1, keep_truncated=0), 3, 3)


def test_long_conversation_in_small_batches(spark):
    """State is carried from batch to batch, and a conversation of 5000 turns stays in order."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(5000)] + [(2, 0, "user", "Hi."), (None, 3, "assistant", "Hm."), (None, 9, None, None)]
        got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (got[1].audit, got[1].cost) == ("K" * 5000, 0)
    assert got[1].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for c, _, r, t in rows if c == 1).encode()).hexdigest()
    assert (got[2].audit, got[None].audit, got[None].gaps, got[None].blank) == ("D", "DD", 5, 1)


def test_turn_numbers(spark):
    rows = [(1, None, "user", "A."), (1, None, "user", "B."), (1, 5, "assistant", "C."), (1, 5, "user", "D."), (1, 9, "assistant", "E."), (2, None, "user", "F.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.gaps for r in audit_conversations(table).collect()} == {1: 3, 2: 0}
    assert audit_conversations(table.limit(0)).count() == repair_conversations(table.limit(0)).count() == 0
