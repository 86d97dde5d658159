"""Repairs against trying all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random

from meterline.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(rows):
    """Cheapest edits by search over positions and last roles; equal costs come in the
    order of their audits."""
    heap, best = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit
        if (i, last) in best:
            continue
        best.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, due))
        if i < len(rows):
            role, fault = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if fault in ("none", "truncated"):
                flaw = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + flaw, audit + "R", i + 1, due))
                if role[:1] == due or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + flaw, audit + "K", i + 1, role[:1]))


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "none" if bare[-1] in ".!?" else "truncated"
        out.append((role, fault))
        seen.add((role, text))
    return out


def test_random_conversations(spark):
    rng = random.Random(3)
    convs = {
        c: sorted(
            (rng.randrange(12), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["", " \n", "Yes.", "No!", "and", "Why? ", "or "]))
            for _ in range(rng.randrange(1, 11))
        )
        for c in range(300)
    }
    got = repair(spark.createDataFrame([(c, *row) for c, rows in convs.items() for row in rows], SCHEMA)).collect()
    assert len(got) == len(convs)
    for r in got:
        rows = convs[r.conv_id]
        faults = _faults(rows)
        assert (r.cost, r.audit) == _cheapest(faults)
        kinds = [fault for _, fault in faults]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        numbers = {row[0] for row in rows}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        roles = "".join(t.role[0] for t in r.turns)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        kept = [t.text for t in r.turns if t.text]
        assert all(text in [row[2] for row in rows] for text in kept)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (None, 1, "user", "Hi."),
        (2, 5, "user", "x" * 2_000_000 + "."),
    ] + [(3, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5000)]
    extra = spark.createDataFrame([(*r, 1, "y") for r in rows], SCHEMA + ", rows int, `content-type` string")
    got = {r.conv_id: r for r in repair(extra).collect()}
    assert (got[1].audit, got[1].cost, got[1].blank, got[1].duplicate, got[1].gaps) == ("DKDI", 8, 1, 1, 0)
    assert got[None].audit == "KI" and len(got[2].turns[0].text) == 2_000_001
    assert got[3].audit == "K" * 5000 and got[3].cost == 0
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
