"""Repaired conversations against a search through all edits. All chats are made up for these tests."""

import hashlib
import itertools
import random
import re

from txrisk.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not words else "duplicate" if (role, text) in seen
                     else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired lines) of the best of all lists of edits with up to two rows inserted in each place."""
    inserts, best = ["", "u", "a", "ua", "au"], None
    names = {"u": "user", "a": "assistant"}
    choices = []
    for (_, role, text), fault in zip(rows, faults(rows)):
        options = [("D", 3, None)]
        if fault not in ("blank", "duplicate"):
            late = fault == "truncated"
            options += [("K", late, (role, text)), *[("R", 2 + late, (names[c], text)) for c in "ua"]]
        choices.append(options)
    for gaps in itertools.product(inserts, repeat=len(rows) + 1):
        for edits in itertools.product(*choices):
            audit, cost, out = "", 0, []
            for i, gap in enumerate(gaps):
                audit, cost, out = audit + "I" * len(gap), cost + 2 * len(gap), out + [(names[c], "") for c in gap]
                if i < len(edits):
                    audit, cost = audit + edits[i][0], cost + edits[i][1]
                    out += [edits[i][2]] if edits[i][2] else []
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
    return best


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    cost, audit, lines = cheapest(rows)
    found, turns = faults(rows), {t for t, _, _ in rows if t is not None}
    pairs = ["".join(r[1][:1] for r in p) for p in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[found.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut off", " \n", "Why? ", "é"]
    chats = {i: [(rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 4))]
             for i in range(150)}
    rows = [(i, *r, "x") for i, chat in chats.items() for r in chat]
    rng.shuffle(rows)
    repaired = cv.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r[0]: tuple(r)[1:] for r in cv.summaries(repaired).collect()}
    assert found == {i: expected(chat) for i, chat in chats.items()}


def test_long_conversations_run_across_batches(spark):
    n = 25_000
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "x") for t in range(n) if t != 11_111]
    rows += [(None, 0, "user", None, "x"), (8, 2**60, None, "Hello.", "x")]
    repaired = cv.repair(spark.createDataFrame(rows, SCHEMA)).cache()
    found = {r[0]: r for r in cv.summaries(repaired).collect()}
    assert found[7].audit == "K" * 11_111 + "I" + "K" * (n - 11_112) and (found[7].gaps, found[7].cost, found[7].illegal) == (1, 2, 1)
    assert found[None].audit == "D" and found[None].blank == 1
    assert repaired.filter("conv_id = 8").select("turn", "edit", "role", "text").collect() == [
        (2**60, "D", None, "Hello.")]


def test_no_conversations(spark):
    assert cv.summaries(cv.repair(spark.createDataFrame([], SCHEMA))).count() == 0
