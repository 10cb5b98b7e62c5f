"""Finding faults in conversations, and the cheapest edits that mend their structure.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.
Turns are kept (K), given another role (R), deleted (D) or inserted (I).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns whose edits are ranked at once.
BLOCK = 20_000
_LETTERS = np.frombuffer(b"DIKR", np.uint8)
_NONE = 255

# What came before: nothing, a system, a user or an assistant turn. An initial is one of these
# numbers too, 0 for any other role. A conversation may end after nothing or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_FINE, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@cache
def _choices(after: tuple[int, ...] | None, code: int) -> tuple[int, tuple[int, ...], bytes]:
    """One step back of the search for the least cost.

    ``after`` has the cost of all later turns for each role that may come before them, less
    the smallest; None stands for the end. ``code`` is the turn's initial times 4 plus its
    fault. Returns what the smallest cost grows by, the costs before the turn, and for each
    role before it and letter where a cheapest edit leads (4 more if the turn is still to
    come), or ``_NONE``.
    """
    initial, fault = divmod(code, 4)
    edits = []
    for state, then in enumerate(_NEXT):
        if after is None:
            edits.append({})
            continue
        cut_off = CUT_OFF * (fault == _TRUNCATED)
        edits.append({0: (DELETE + after[state], state)})
        if fault < _BLANK:
            edits[-1][3] = (RELABEL + cut_off + after[then], then)
            if initial == then or initial == _SYSTEM and state == _START:
                edits[-1][2] = (cut_off + after[initial], initial)
    costs = [min((c for c, _ in e.values()), default=np.inf) for e in edits]
    if after is None:
        costs[_START] = costs[_ASSISTANT] = 0
    for _ in _NEXT:
        costs = [min(c, INSERT + costs[then]) for c, then in zip(costs, _NEXT)]
    for e, then in zip(edits, _NEXT):
        e[1] = (INSERT + costs[then], then + 4)
    least = min(costs)
    leads = [e[x][1] if x in e and e[x][0] == c else _NONE for e, c in zip(edits, costs) for x in range(4)]
    return least, tuple(c - least for c in costs), bytes(leads)


def _least_audits(leads: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The first of all cheapest audits in ASCII order, for each conversation of a block.

    ``leads`` has the cheapest edits of each turn as ``_choices`` gives them, and ``starts``
    the nodes where conversations begin: 4 times the turn plus the role before it. Every edit
    gets a rank among all audits of 1, 2, 4, 8 ... letters that begin with it, from its rank
    and that of the edit half as far on. The best-ranked edit at each start begins its
    audit, and the doubled pointers give all others at once. Returns the letters, their
    conversation, and the node behind the last.
    """
    flat = leads.ravel()
    edits = np.flatnonzero(flat != _NONE)
    letter, node = edits % 4, edits // 4
    target = (node // 4 + (flat[edits] < 4)) * 4 + flat[edits] % 4
    end = len(edits)

    def best_at(rank: np.ndarray) -> np.ndarray:
        best = np.full(4 * len(leads) + 4, end)
        order = np.lexsort((rank[:end], node))[::-1]
        best[node[order]] = order
        return best

    rank = np.r_[letter + 1, 0]
    jumps = [np.r_[best_at(rank)[target], end]]
    while (jumps[-1] != end).any():
        jump = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jumps.append(jump[jump])
    first = best_at(rank)[starts]
    owner = np.flatnonzero(first != end)
    path, place = first[owner], np.zeros(len(owner), np.int64)
    for power in reversed(range(len(jumps))):
        far = jumps[power][path]
        inside = far != end
        path, owner, place = np.r_[path, far[inside]], np.r_[owner, owner[inside]], np.r_[place, place[inside] + (1 << power)]
    order = np.lexsort((place, owner))
    return _LETTERS[letter[path[order]]], owner[order], int(target[path[order[-1]]]) if len(order) else int(starts[-1])


def cheapest_edits(conversations: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and audit of each conversation, given the codes of its turns in order.

    Conversations are ranked in blocks of about ``BLOCK`` turns; a longer one takes several.
    """
    costs, leads = [], []
    for codes in conversations:
        added, vector, lead = _choices(None, 0)
        total, steps = added, [lead]
        for code in reversed(codes.tolist()):
            added, vector, lead = _choices(vector, code)
            total += added
            steps.append(lead)
        costs.append(total + vector[_START])
        leads.append(steps[::-1])
    audits, at = [], 0
    while at < len(leads):
        if len(leads[at]) > BLOCK:
            parts, state = [], _START
            for turn in range(0, len(leads[at]), BLOCK):
                piece = np.frombuffer(b"".join(leads[at][turn : turn + BLOCK]), np.uint8).reshape(-1, 16)
                letters, _, last = _least_audits(piece, np.array([state]))
                parts.append(letters.tobytes())
                state = last % 4
            audits.append(b"".join(parts))
            at += 1
            continue
        upto, turns = at, 0
        while upto < len(leads) and turns + len(leads[upto]) <= BLOCK:
            turns += len(leads[upto])
            upto += 1
        sizes = np.array([len(x) for x in leads[at:upto]])
        block = np.frombuffer(b"".join(b"".join(x) for x in leads[at:upto]), np.uint8).reshape(-1, 16)
        letters, owner, _ = _least_audits(block, 4 * (np.cumsum(sizes) - sizes))
        cut = np.searchsorted(owner, np.arange(len(sizes) + 1))
        audits += [letters[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])]
        at = upto
    return [(cost, audit.decode()) for cost, audit in zip(costs, audits)]


def _summaries(conversations: list[tuple]) -> list[tuple]:
    """The row of counts, cost and audit for each (id, turn numbers, whether they are null, codes)."""
    rows = []
    for (name, turns, missing, codes), (cost, audit) in zip(conversations, cheapest_edits([c[3] for c in conversations])):
        turns, fault, initial = turns[~missing], codes % 4, codes // 4
        gaps = int(turns[-1]) - int(turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0
        legal = (initial[1:] == np.array(_NEXT)[initial[:-1]]) & (initial[:-1] != 0)
        counts = np.bincount(fault, minlength=4).tolist()
        rows.append((name, gaps, counts[_BLANK], counts[_DUPLICATE], counts[_TRUNCATED], int(np.count_nonzero(~legal)), cost, audit))
    return rows


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation from its turns, which may be spread over several batches."""
    waiting, size, parts, name, kind = [], 0, [], None, None
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def finished() -> pa.RecordBatch:
        ids, *columns = zip(*_summaries(waiting))
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], names)

    for batch in batches:
        kind = batch.column("id").type
        missing, codes = batch.column("turn").is_null().to_numpy(False), batch.column("code").to_numpy()
        turns, at = batch.column("turn").fill_null(0).to_numpy(), 0
        for key, same in groupby(batch.column("id").to_pylist()):
            upto = at + sum(1 for _ in same)
            if parts and key != name:
                waiting.append((name, *map(np.concatenate, zip(*parts))))
                parts = []
                if size >= BLOCK:
                    yield finished()
                    waiting, size = [], 0
            name = key
            parts.append((turns[at:upto], missing[at:upto], codes[at:upto]))
            size += upto - at
            at = upto
    if parts:
        waiting.append((name, *map(np.concatenate, zip(*parts))))
        yield finished()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit through its turns, which come right behind it."""
    roles = {_USER: b"user", _ASSISTANT: b"assistant"}
    plan, audit, state, digest = None, iter(()), _START, None

    def add(role: bytes, text: bytes) -> None:
        nonlocal digest
        if digest is None:
            digest = hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(role + b":")
        digest.update(text)

    def next_edit() -> str | None:
        """The next letter that isn't an insertion; those are carried out."""
        nonlocal state
        for letter in audit:
            if letter != "I":
                return letter
            state = _NEXT[state]
            add(roles[state], b"")
        return None

    def result() -> dict:
        next_edit()
        return plan | {"repaired_sha256": (digest or hashlib.sha256()).hexdigest()}

    initials, schema = {b"s": _SYSTEM, b"u": _USER, b"a": _ASSISTANT}, None
    for batch in batches:
        schema, done = pa.schema([*batch.schema.field("plan").type, ("repaired_sha256", pa.string())]), []
        for new, role, text in zip(*(batch.column(c).to_pylist() for c in ("plan", "role", "text"))):
            if new is not None:
                if plan is not None:
                    done.append(result())
                plan, audit, state, digest = new, iter(new["audit"]), _START, None
                continue
            letter = next_edit()
            if letter == "K":
                state = initials[role[:1]]
                add(role, text)
            elif letter == "R":
                state = _NEXT[state]
                add(roles[state], text)
        yield pa.RecordBatch.from_pylist(done, schema)
    if plan is not None:
        yield pa.RecordBatch.from_pylist([result()], schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of each conversation, and the cheapest edits that leave it in good order.

    Turns are taken by number, those without one first; equal numbers go by a digest of role and text.
    A turn is blank (only white space), else a duplicate (same role and text as an earlier
    one), else truncated (its last character that is no white space isn't one of ``.!?``).
    To keep a turn costs nothing, another role (user or assistant) ``RELABEL``, to delete it
    ``DELETE``, an empty user or assistant turn ``INSERT``, and a truncated turn that stays
    ``CUT_OFF``. Blank turns and duplicates must go.

    Returns ``id_col``; ``gaps``, the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated``; ``illegal``, the neighbours whose roles don't
    follow each other; ``cost``; ``audit``, the letters of the edits in order, the first in
    ASCII order of all cheapest; and ``repaired_sha256`` of the lines ``role:text`` that
    remain. A null role or text counts as one space, and rows without an id form one
    conversation. Other columns are ignored.

    Edits are chosen from one byte per turn, without texts. These follow in a second
    shuffle, right behind their audit, and are hashed as they pass: however long a
    conversation is, a task holds a batch of its texts and some bytes for each of its turns.
    """
    space = F.lit(" \t\n\x0b\x0c\r")
    filled = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)))

    end = F.right(F.rtrim("text", space), F.lit(1))
    initial = F.when(F.length("role") > 0, F.instr(F.lit("sua"), F.substring("role", 1, 1))).otherwise(0)
    earlier = F.row_number().over(Window.partitionBy("id", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", _BLANK).when(earlier, _DUPLICATE).when(F.col("end").isin(*".!?"), _FINE).otherwise(_TRUNCATED)
    codes = rows.select("id", "turn", "digest", initial.alias("initial"), end.alias("end")).withColumn("code", (F.col("initial") * 4 + fault).cast("tinyint"))
    kind = rows.schema["id"].dataType.simpleString()
    plans = (codes.select("id", "turn", "digest", "code").repartition("id").sortWithinPartitions("id", "turn", "digest")
             .mapInArrow(_plans, f"id {kind}, {_SUMMARY}"))

    plan = F.struct(*plans.columns)
    steps = plans.select("id", plan.alias("plan")).unionByName(
        rows.select("id", "turn", "digest", F.encode("role", "UTF-8").alias("role"), F.encode("text", "UTF-8").alias("text")), allowMissingColumns=True)
    mended = (steps.repartition("id").sortWithinPartitions("id", F.col("plan").isNull(), "turn", "digest").select("plan", "role", "text")
              .mapInArrow(_hashes, f"id {kind}, {_SUMMARY}, repaired_sha256 string"))
    return mended.withColumnRenamed("id", id_col)
