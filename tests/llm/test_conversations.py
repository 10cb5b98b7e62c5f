"""Repair of conversations, against a search through all cheapest edits."""

import hashlib
import random
from functools import cache

import numpy as np

from tessera.llm import conversations
from tessera.llm.conversations import cheapest_edits, repair_conversations

SPACE = " \t\n\x0b\x0c\r"
ORDER = {("", "u"): "u", ("", "s"): "s", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def repaired(turns):
    """Everything about one conversation's (turn, role, text) rows, by trying every edit."""
    filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    digest = lambda r, x: hashlib.sha256(f"{len(r)}:{r}{x}".encode()).digest()
    rows = sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, digest(*t[1:])))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, before, inserted=0):
        found = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        step = lambda cost, letter, lines, rest: found.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        if i < len(rows):
            _, role, text = rows[i]
            step(4, "D", (), best(i + 1, before))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if (before, role[:1]) in ORDER:
                    step(extra, "K", (f"{role}:{text}",), best(i + 1, role[:1]))
                for new in ("user", "assistant"):
                    if (before, new[0]) in ORDER:
                        step(3 + extra, "R", (f"{new}:{text}",), best(i + 1, new[0]))
        if inserted < 3:
            for new in ("user", "assistant"):
                if (before, new[0]) in ORDER:
                    step(3, "I", (f"{new}:",), best(i, new[0], inserted + 1))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "")
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_full_search(spark):
    # Turns made up for this test.
    pick = random.Random(3)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None, "sage"], ["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "é。", "a\n", "Yes."]
    chats = {i: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Text {n}.") for n in range(pick.randrange(1, 12))] for i in range(150)}
    chats[None] = [(None, None, None), (3, "user", "Hi."), (3, "user", "Hi.")]
    rows = [(i, *t, 1, "x") for i, turns in chats.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code int, audit string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(df).collect()}
    assert found == {i: repaired(turns) for i, turns in chats.items()}
    assert repair_conversations(df.limit(0)).count() == 0


def test_blocks_give_the_same_audit(monkeypatch):
    pick = np.random.default_rng(1)
    chats = [pick.integers(0, 16, n).astype(np.int8) for n in (1, 2, 300, 7, 64, 65, 40)]
    whole = cheapest_edits(chats)
    for block in (1, 7, 64):
        monkeypatch.setattr(conversations, "BLOCK", block)
        assert cheapest_edits(chats) == whole
