"""Conversation repair against a search over all lists of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from dealflow.llm import conversations
from dealflow.llm.conversations import repair_report

LEGAL = {"su", "ua", "au"}


def cheapest(rows):
    """Cost, least audit and repaired turns by a search in order of cost and audit."""
    agenda = [(0, "", 0, ())]
    seen = set()
    while True:
        cost, audit, at, turns = heapq.heappop(agenda)
        initials = "".join(role[:1] or "-" for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if (at, initials[-1:]) in seen:
            continue
        seen.add((at, initials[-1:]))
        options = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            options.append((3, "D", 1, None, None))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                options += [(extra, "K", 1, role, text), *((2 + extra, "R", 1, new, text) for new in ("user", "assistant"))]
        for price, letter, step, role, text in options:
            said = turns if role is None else (*turns, (role, text))
            shown = "".join(r[:1] or "-" for r, _ in said)
            if re.fullmatch("s?(ua)*u?", shown):
                heapq.heappush(agenda, (cost + price, audit + letter, at + step, said))


def expected(turns):
    rows, seen, counts, numbers = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}, [n for n, _, _ in turns if n is not None]
    for _, role, text in turns:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        rows.append((role, text, fault))
    cost, audit, repaired = cheapest(rows)
    initials = [role[:1] for role, _, _ in rows]
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def broken(seed: int, count: int, longest: int):
    """Made-up conversations with missing, empty, cut, repeated and misplaced turns."""
    rng = random.Random(seed)
    for conversation in range(count):
        turns, number = [], None if rng.random() < 0.1 else rng.randint(0, 3)
        for _ in range(rng.randint(1, longest)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            turns.append((number, role, rng.choice(["Yes.", "No!\n", "cut off", " \t", "", f"{rng.random()}?", f"{rng.random()}"])))
            number = rng.randint(0, 3) if number is None else number + rng.choice([1, 1, 1, 2])
        yield conversation, turns


@pytest.mark.parametrize("block_bits, longest", [(14, 8), (1, 12), (2, 12)])
def test_equals_search_over_all_edits(spark, monkeypatch, block_bits, longest):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(conversations, "RUN_BITS", 1)
    cases = dict(broken(block_bits, 150, longest))
    rows = [(i, number, role, text, "x") for i, turns in cases.items() for number, role, text in turns]
    random.Random(1).shuffle(rows)
    named = spark.createDataFrame([(i,) for i in [*cases, 999, 999, None]], "conv_id long")
    found = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"), named)
    got = {row.conv_id: tuple(row)[1:] for row in found.collect()}
    empty = hashlib.sha256().hexdigest()
    assert got == {i: expected(turns) for i, turns in cases.items()} | {999: (0, 0, 0, 0, 0, 0, "", empty)}


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up turns: a null role and text, and a row of no conversation.
    turns = spark.createDataFrame([(1, None, None, "Hi."), (1, 0, "assistant", None), (None, 1, "user", "Lost.")], schema)
    row = repair_report(turns, turns).collect()
    assert [(r.conv_id, r.blank, r.cost, r.audit) for r in row] == [(1, 1, 6, "DD")]
    nothing = spark.createDataFrame([], schema)
    assert repair_report(nothing, nothing).count() == 0
