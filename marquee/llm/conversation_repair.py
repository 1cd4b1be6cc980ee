"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns
in turn, the assistant last, or no turns at all. Turns that are blank or say again
what was said before must go, and keeping one that breaks off costs a little. Edits
keep, rename, delete or insert turns; of the cheapest ways to a sound conversation the
one whose letters come first in the alphabet is taken.

What may follow depends only on four states: nothing yet, after the system turn,
after a user's and after an assistant's. The cost of finishing from each of them is a
vector, of which only the differences matter, and there are few different ones. For
every block of four turns a table says which vector before it belongs to the
vector after it (the method of Four Russians). So a conversation is first read from its
end by table lookups, one for each block. Then each block is expanded between its two
vectors, which tells at each turn every edit that a cheapest way may begin with, and
ties are settled from the front. Expanded blocks are remembered, as they recur.

Turns are put in order across the whole table, and a long conversation is spread over
many tasks with its texts. Only a byte and a place for each turn pass through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import bounded_slices
from marquee.session import saved

#: Turns of a block.
BLOCK = 4
#: What is wrong with a turn, by the number that stands for it; the first that holds.
FAULTS = ("none", "truncated", "blank", "duplicate")
#: Initials of the roles that have a place in a conversation; any other role has none.
ROLES = "sua"

DELETE, RENAME, INSERT, TRUNCATED = 3, 2, 2, 1
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or renamed turn, by the state before it.
_NEXT = (USER, USER, ASSISTANT, USER)
#: The state after a kept turn, by its role and the state before it.
_KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: What is left to do after the last turn, by state. Small letters stand for edits that
#: make an assistant's turn.
_END = ("", "Ii", "i", "")

Vector = tuple[int, ...]


def _edits(after: Vector, turn: int, state: int) -> list[tuple[int, str, int]]:
    """Cost to finish, letter and next state of each edit of a turn, by letter."""
    role, fault = divmod(turn, len(FAULTS))
    found = [(DELETE + after[state], "D", state)]
    if FAULTS[fault] in ("none", "truncated"):
        kept = _KEPT.get(((ROLES + "?")[role], state))
        if kept is not None:
            found.append((TRUNCATED * fault + after[kept], "K", kept))
        new = _NEXT[state]
        found.append((RENAME + TRUNCATED * fault + after[new], "R" if new == USER else "r", new))
    return found


def _before(after: Vector, turn: int) -> Vector:
    """Costs to finish before a turn, from those after it. More than two turns
    inserted in a row never help."""
    own = [min(_edits(after, turn, state))[0] for state in range(4)]
    return tuple(min(own[s], INSERT + own[_NEXT[s]], 2 * INSERT + own[_NEXT[_NEXT[s]]]) for s in range(4))


@lru_cache(maxsize=1)
def _tables() -> tuple[list[Vector], np.ndarray, np.ndarray]:
    """All vectors there are, less their smallest cost, the one after the last turn
    first; which of them comes before each turn, and before each block of turns."""
    turns = range((len(ROLES) + 1) * len(FAULTS))
    vectors = [tuple(INSERT * len(rest) for rest in _END)]
    steps = []
    for vector in vectors:  # grows on the way
        row = []
        for turn in turns:
            before = _before(vector, turn)
            before = tuple(cost - min(before) for cost in before)
            if before not in vectors:
                vectors.append(before)
            row.append(vectors.index(before))
        steps.append(row)
    step = np.array(steps, dtype=np.uint8)
    block = np.arange(len(turns) ** BLOCK)
    before = np.repeat(np.arange(len(vectors))[:, None], len(block), axis=1)
    for place in range(BLOCK):  # the last turn of a block has the lowest digit
        before = step[before, block // len(turns) ** place % len(turns)]
    return vectors, step, before


@lru_cache(maxsize=1 << 16)
def _expanded(after: int, turns: bytes, state: int) -> tuple[list[str], int]:
    """Edits at each turn of a block and the state behind it, from the number of the
    vector after the block and the state before it."""
    vectors, step, _ = _tables()
    behind = [after]
    for turn in turns[:0:-1]:
        behind.append(int(step[behind[-1], turn]))
    edits = []
    for turn, number in zip(turns, reversed(behind)):
        vector, letters = vectors[number], ""
        best = _before(vector, turn)
        while True:
            cheapest = {edit[1]: edit[2] for edit in _edits(vector, turn, state) if edit[0] == best[state]}
            if "D" in cheapest or INSERT + best[_NEXT[state]] != best[state]:
                break
            state = _NEXT[state]
            letters += "I" if state == USER else "i"
        letter = next(iter(cheapest))  # in the order of the alphabet
        state = cheapest[letter]
        edits.append(letters + letter)
    return edits, state


def cheapest_edits(turns: np.ndarray) -> list[str]:
    """Edits at each turn of a conversation, from one number per turn: that of its
    role times 4, and that of its fault."""
    number = 0
    _, step, blocks = _tables()
    whole = len(turns) // BLOCK * BLOCK
    for turn in turns[whole:][::-1]:
        number = int(step[number, turn])
    base = len(step[0]) ** np.arange(BLOCK - 1, -1, -1)
    after = []
    for block in (turns[:whole].reshape(-1, BLOCK) @ base)[::-1].tolist():
        after.append(number)
        number = int(blocks[number, block])
    held, state, edits = turns.astype(np.uint8).tobytes(), NOTHING, []
    for first, number in zip(range(0, len(turns), BLOCK), [*reversed(after), 0]):
        found, state = _expanded(number, held[first : first + BLOCK], state)
        edits += found
    if edits:
        edits[-1] += _END[state]
    return edits


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and numbers of each conversation's turns, which follow one another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        change = np.diff(ids.dictionary_encode().indices.fill_null(-1).to_numpy())
        for a, b in pairwise([0, *np.flatnonzero(change) + 1, batch.num_rows]):
            if held and held[0].column("conv_id")[0].as_py() != ids[a].as_py():
                yield tuple(np.concatenate([part.column(c).to_numpy() for part in held]) for c in ("place", "number"))
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield tuple(np.concatenate([part.column(c).to_numpy() for part in held]) for c in ("place", "number"))


def _edits_by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, edits = [], []
    for place, number in _conversations(batches):
        places.append(place)
        edits += cheapest_edits(number)
        if len(edits) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(edits)], ["place", "edits"])
            places, edits = [], []
    if edits:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(edits)], ["place", "edits"])


def _has(text: str, pattern: str) -> Column:
    return F.col(text).rlike(pattern)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest edits that make every conversation of ``turns`` sound.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in the order of
    ``turn``, nulls first, then of role and text. Returns one row per input row with
    these columns, null roles and texts as empty ones, and

    - ``place``: a number that grows along each conversation;
    - ``fault``: ``blank`` (only white space), ``duplicate`` (role and text were there
      before), ``truncated`` (doesn't end in ``.``, ``!`` or ``?``) or ``none``;
    - ``edits``: what to do at this turn, in order: ``I`` and ``i`` insert an empty
      user's or assistant's turn, ``R`` and ``r`` rename this one to user or assistant,
      ``K`` keeps and ``D`` deletes it. Letters after K, R, r or D stand behind the last turn.

    Repeated rows are turns that repeat. Rows without a conv_id are one conversation.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Equal rows may come in any order, so many copies are dealt to several tasks.
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40), F.rand(0))
    ordered = saved(
        dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "ordered-turns"
    )
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    first = ordered.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(~_has("text", r"[^\x20\x09-\x0D]"), 2).when(F.col("first").isNull(), 3)
        .when(~_has("text", r"[.!?][\x20\x09-\x0D]*\z"), 1).otherwise(0)
    )
    role = F.lit(len(ROLES))
    for number, initial in enumerate(ROLES):
        role = F.when(F.startswith("role", F.lit(initial)), number).otherwise(role)
    marked = saved(
        ordered.join(first, "place", "left").select("conv_id", "place", fault.alias("fault"), (role * len(FAULTS) + fault).cast("int").alias("number")),
        "turn-faults",
    )
    edits = marked.select("conv_id", "place", "number").repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _edits_by_place, "place bigint, edits string"
    )
    named = F.element_at(F.array(*[F.lit(name) for name in FAULTS]), F.col("fault") + 1)
    return (
        ordered.join(marked.select("place", named.alias("fault")), "place").join(edits, "place")
        .select("conv_id", "turn", "role", "text", "place", "fault", "edits")
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``place`` and ``step`` to order by,
    ``role`` and ``text``, from what ``repair_conversations`` found."""
    each = repairs.select("conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").isin("I", "R"), "user").otherwise("assistant")
    text = F.when(F.lower("edit") == "i", "").otherwise(F.col("text"))
    return each.where(~F.col("edit").isin("D", "")).select("conv_id", "place", "step", role.alias("role"), text.alias("text"))


class _Report:
    """Sums over one conversation, turn by turn."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.turns, self.missing = conv_id, 0, 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = 0
        self.role = self.turn = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn: int | None, role: str, text: str, fault: str, edits: str) -> None:
        if turn is not None:
            self.missing += 0 if self.turn is None else max(0, turn - self.turn - 1)
            self.turn = turn
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        self.turns += 1
        self.faults[fault] += 1
        self.audit.append(edits.upper())
        for edit in edits:
            if edit == "D":
                self.cost += DELETE
                continue
            self.cost += {"K": 0, "R": RENAME, "I": INSERT}[edit.upper()] + (TRUNCATED if fault == "truncated" and edit in "KRr" else 0)
            name = role if edit == "K" else "user" if edit in "IR" else "assistant"
            self.digest.update(self.joint + f"{name}:{'' if edit in 'Ii' else text}".encode())
            self.joint = b"\n"

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "turns": self.turns, "gaps": self.missing, **{name: self.faults[name] for name in ("blank", "duplicate", "truncated")},
            "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest(),
        }


def repair_reports(repairs: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` found.

    ``turns``; ``gaps``, the numbers missing between its least and greatest ``turn``;
    turns that are ``blank``, ``duplicate`` and ``truncated``; ``illegal``, neighbours
    whose roles may not follow each other; ``cost`` of the edits; ``audit``, their letters;
    ``repaired_sha256``, the checksum of the repaired ``role:text`` lines. A checksum
    takes its input in order, so a conversation's texts stream through one task,
    which holds a few of them at a time.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in bounded_slices(batches, "text"):
            for conv_id, *turn in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits")]):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    counts = ["turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    id_type = repairs.schema["conv_id"].dataType
    schema = pa.schema([
        ("conv_id", pa.string() if id_type.simpleString() == "string" else pa.int64()), *[(c, pa.int64()) for c in counts],
        ("audit", pa.string()), ("repaired_sha256", pa.string()),
    ])
    ordered = repairs.withColumn("conv_id", F.col("conv_id").cast("string" if id_type.simpleString() == "string" else "bigint"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(
        report, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    )
