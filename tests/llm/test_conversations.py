"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import heapq
import itertools
import random
import re

from clickwell.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
LEGAL, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def _cheapest(rows):
    """Cheapest edits of (role, text, fault) rows: a shortest-path search over partly edited conversations."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, out
        if (at, roles[-1:]) in done or not BEGUN.fullmatch(roles):
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + new[0], (*out, (new, text))))


def _expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    seen, checked = set(), []
    for _, _, role, text, _ in rows:
        role, text = role or "", text or ""
        said = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        checked.append((role, text, fault))
    turns = {r[1] for r in rows} - {None}
    initials = [r[0][:1] or "?" for r in checked]
    counts = [sum(c[2] == f for c in checked) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    cost, audit, out = _cheapest(checked)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit), list(out)


def _check(spark, rows):
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (str(r.conv_id), r.position)):
        assert r.position == len(texts.setdefault(r.conv_id, []))
        texts[r.conv_id].append((r.role, r.text))
    convs = {r[0] for r in rows}
    want = {c: _expected([r for r in rows if r[0] == c]) for c in convs}
    assert got == {c: w[0] for c, w in want.items()}
    assert texts == {c: w[1] for c, w in want.items() if w[1]}


def test_short_conversations_match_a_search(spark):
    rng, rows = random.Random(3), []
    for conv in range(150):
        for _ in range(rng.randint(1, 6)):
            turn, role = rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv or None, turn, role, rng.choice(["Yes.", "No!", "Why? \n", "and then", "", " \t", None, f"Fine {rng.random()}."]), 1))
    _check(spark, rows)


def test_a_long_conversation_is_parsed_in_blocks(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.", 0) for t in range(9000) if t != 40]
    rows += [(1, 9000, "user", "Again.", 0)] * 700 + [(2, 0, "user", "Hello.", 0), (2, 1, "assistant", "Hello.", 0)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r.conv_id: r for r in report.collect()}
    assert got[2].audit == "KK" and (got[1].gaps, got[1].duplicate, got[1].illegal) == (1, 699, 700)
    # one turn is missing and one is left over at the end: the line beside the gap and the last one go
    assert got[1].cost == 2 * 2 + 2 * 699 and got[1].audit.count("D") == 701 and len(got[1].audit) == len(rows) - 2
    assert repaired.where("conv_id = 1").count() == 8998


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and repaired.collect() == []
