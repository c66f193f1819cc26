"""Role repair of conversations at least cost, and their rendering as chat text.

Chat models learn from turns in a fixed order: an optional system turn, then user and
assistant in turn, the assistant last. Recorded conversations break that order. Here
each turn may be kept or relabelled, joined to the turn before it, or preceded by an
empty turn of the missing role, each at a cost. The cheapest way for a whole
conversation is found by dynamic programming over the automaton of legal turns.

A turn's effect is a small matrix: the least cost from each role that may precede it
to each role that it may take. Such matrices combine in any grouping, so a
conversation of any length can lie on many partitions: each sums up its first and last
conversation, one pass over those sums fixes the roles at the borders, and every
partition then repairs its own turns.

Turns are ordered by number, then role and text; turns without a number come first.
Null and unknown roles cost little to relabel, and null texts count as empty. Repeated
rows are turns like any other. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.storage import checkpointed

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
JOIN, INSERT, RELABEL, RELABEL_UNKNOWN = 0.4, 1.5, 2.0, 0.25
_NEVER = np.inf

#: From the role before (or the start) to a turn's own role: cost, whether the turn is joined, and the empty role put before it.
MOVES = {
    (START, SYSTEM): (0.0, False, None),
    (START, USER): (0.0, False, None),
    (START, ASSISTANT): (INSERT, False, USER),
    (SYSTEM, SYSTEM): (JOIN, True, None),
    (SYSTEM, USER): (0.0, False, None),
    (SYSTEM, ASSISTANT): (INSERT, False, USER),
    (USER, USER): (JOIN, True, None),
    (USER, ASSISTANT): (0.0, False, None),
    (ASSISTANT, USER): (0.0, False, None),
    (ASSISTANT, ASSISTANT): (JOIN, True, None),
}
#: Cost of ending after each role: an answer is put after a last user turn, a question and an answer after a lone system turn.
ENDING = np.array([0.0, 2 * INSERT, INSERT, 0.0])


def _costs(role: str | None) -> np.ndarray:
    own = ROLES.index(role) + 1 if role in ROLES else None
    out = np.full((4, 4), _NEVER)
    for (before, after), (cost, _, _) in MOVES.items():
        out[before, after] = cost + (RELABEL_UNKNOWN if own is None else RELABEL * (after != own))
    return out


_TURN_COSTS = {role: _costs(role) for role in (None, *ROLES)}


def _turn_costs(role: str | None) -> np.ndarray:
    role = (role or "").strip().lower()
    return _TURN_COSTS[role if role in ROLES else None]


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least cost of one stretch of turns followed by another."""
    return (a[:, :, None] + b[None]).min(1)


def repaired_roles(roles: list[str | None], before: int = START, end: np.ndarray = ENDING) -> list[int]:
    """The cheapest legal role of each turn. before: role of the turn before; end: cost of what follows each last role. Ties go to the earlier role."""
    to_end = [end]
    for role in reversed(roles):
        to_end.append((_turn_costs(role) + to_end[-1]).min(1))
    chosen = []
    for k, role in enumerate(roles):
        before = int((_turn_costs(role)[before] + to_end[len(roles) - 1 - k]).argmin())
        chosen.append(before)
    return chosen


def _opening(role: int) -> str:
    return f"<|im_start|>{ROLES[role - 1]}\n"


_CLOSING = "<|im_end|>\n"


def rendered(role: int, before: int, text: str | None, last: bool) -> str:
    """The turn's part of the conversation's text. A turn closes the one before it, so that later ones can still join."""
    _, joined, missing = MOVES[before, role]
    out = "\n\n" if joined else _CLOSING if before != START else ""
    if missing:
        out += _opening(missing) + _CLOSING
    out += ("" if joined else _opening(role)) + (text or "")
    if last:
        after = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}[role]
        out += _CLOSING + "".join(_opening(r) + _CLOSING for r in after)
    return out


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[pa.RecordBatch]]]:
    """Consecutive rows of one conversation, batch by batch."""
    held, key = [], None
    for batch in batches:
        ids = batch.column(0).to_pylist()
        begin = 0
        for k in range(1, len(ids) + 1):
            if k == len(ids) or ids[k] != ids[begin]:
                if held and key != ids[begin]:
                    yield key, held
                    held = []
                key = ids[begin]
                held.append(batch.slice(begin, k - begin))
                begin = k
    if held:
        yield key, held


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least costs of a partition's first and last conversation."""
    part, number, last = TaskContext.get().partitionId(), 0, None
    names, kinds = ["part", "number", "conversation", "costs"], [pa.int32(), pa.int64(), pa.string(), pa.list_(pa.float64())]

    def row(number: int, key: object, costs: np.ndarray) -> pa.RecordBatch:
        values = (part, number, None if key is None else str(key), costs.ravel())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    for key, rows in _conversations(batches):
        if number == 1 and last is not None:
            yield row(0, *last)
        total = None
        for role in (r for b in rows for r in b.column(2).to_pylist()):
            total = _turn_costs(role) if total is None else combined(total, _turn_costs(role))
        last, number = (key, total), number + 1
    if last is not None:
        yield row(number - 1, *last)


def _borders(summaries: list) -> dict[int, tuple[int, np.ndarray, bool, bool]]:
    """For each partition: role before its first turn, cost of what follows its last conversation, and whether its first and last go on from or into others."""
    found = {}
    chain: list[tuple[int, np.ndarray]] = []

    def close() -> None:
        ends = [ENDING]
        for _, costs in reversed(chain):
            ends.append((costs + ends[-1]).min(1))
        ends.reverse()
        role = START
        for k, (part, costs) in enumerate(chain):
            old = found.get(part, (START, ENDING, False, False))
            before, goes_on = (role, True) if k else (old[0], old[2])
            after, more = (ends[k + 1], True) if k + 1 < len(chain) else (old[1], old[3])
            found[part] = (before, after, goes_on, more)
            role = int((costs[role] + ends[k + 1]).argmin())

    key: object = chain
    for part, _, conversation, costs in sorted(summaries, key=lambda r: (r[0], r[1])):
        if conversation != key or (chain and chain[-1][0] == part):
            close()
            chain.clear()
            key = conversation
        chain.append((part, np.array(costs).reshape(4, 4)))
    close()
    return found


def repaired_chats(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its repaired ``new_role``, whether it is ``joined`` to the turn before, and ``rendered``.

    The conversation's text is its ``rendered`` parts in order of ``position``, which
    ascends within each conversation. Inserted turns are part of the next turn's text,
    or of the last one's.
    """
    rows = turns.select(F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"), F.col(role).alias("r"), F.col(text).alias("x"))
    rows = rows.withColumn("tie", F.xxhash64("x"))
    ordered = checkpointed(rows.repartitionByRange("c", "t", "r", "tie").sortWithinPartitions("c", "t", "r", "tie").drop("tie"))
    summaries = ordered.mapInArrow(_summaries, "part int, number long, conversation string, costs array<double>").collect()  # two rows a partition
    borders = _borders([tuple(r) for r in summaries])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, end, goes_on, more = borders.get(part, (START, ENDING, False, False))
        position = part << 40
        waiting = None
        for number, (_, held) in enumerate(_conversations(batches)):
            if waiting:
                yield from finish(*waiting, ENDING, False)
            waiting = (held, before if number == 0 and goes_on else START, position)
            position += sum(b.num_rows for b in held)
        if waiting:
            yield from finish(*waiting, end, more)

    def finish(held: list[pa.RecordBatch], before: int, position: int, end: np.ndarray, more: bool) -> Iterator[pa.RecordBatch]:
        roles = repaired_roles([r for b in held for r in b.column(2).to_pylist()], before, end)
        done = 0
        for batch in held:
            own = roles[done : done + batch.num_rows]
            earlier = [before, *own[:-1]]
            texts = batch.column(3).to_pylist()
            last = [not more and done + k + 1 == len(roles) for k in range(len(own))]
            out = [rendered(r, b, x, e) for r, b, x, e in zip(own, earlier, texts, last, strict=True)]
            joined = [MOVES[b, r][1] for r, b in zip(own, earlier, strict=True)]
            columns = [*batch.columns[:3], pa.array([ROLES[r - 1] for r in own]), pa.array(joined), pa.array(np.arange(len(own)) + position + done), pa.array(out, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["c", "t", "r", "new_role", "joined", "position", "rendered"])
            before, done = own[-1], done + len(own)

    kind = turns.schema[conversation].dataType.simpleString()
    found = ordered.mapInArrow(repaired, f"c {kind}, t long, r string, new_role string, joined boolean, position long, rendered string")
    return found.select(F.col("c").alias(conversation), F.col("t").alias(turn), F.col("r").alias(role), "new_role", "joined", "position", "rendered")
