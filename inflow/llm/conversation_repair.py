"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A repaired conversation is empty, or it has an optional system turn and then
user and assistant turns in alternation, ending with the assistant. Keeping a
turn is free; giving it another role costs 3, deleting it 4, inserting an
empty turn 3, and a truncated turn that stays 3 more. Blank and repeated
turns must go. Of equally cheap repairs the one whose letters (D, I, K, R)
come first in ASCII order is taken.

The costs of finishing a conversation form a vector over four states: nothing
written yet, or last wrote a system, user or assistant turn. Less their
minimum, few such vectors exist, so a table holds for each vector and each
block of ``BLOCK`` turn symbols the vector in front of the block and what it
adds (the "Four Russians" method). A conversation is read from its end, one
lookup a block; the trace then opens the blocks one by one.

Turns are ordered by turn number, NULL first, then role and text. NULL roles
and texts count as one space. Repeated rows are repeated turns. Rows without
``conv_id`` form one conversation. An empty table gives no rows. A
conversation is streamed in order, never held: of each turn one symbol and
one edit letter stay in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 3
#: Turn symbols: x must go, else the role's initial (o: any other), in capitals when truncated.
SYMBOLS = "xsuaoSUAO"
#: States and what the next new turn makes of them: 0 nothing written, 1 system, 2 user, 3 assistant.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
ALTERNATING = ("su", "ua", "au")

Vector = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Vector:
    for _ in NEXT:
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Costs after the last turn: only an empty conversation or an assistant turn may end it.
END = _with_inserts([0, 1000, 1000, 0])


def kept_as(state: int, symbol: str) -> int | None:
    """The state after keeping a turn unchanged, or None where it does not fit."""
    initial = symbol.lower()
    if state == 0 and initial == "s":
        return 1
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else None


def _edits(state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of everything that can happen to a turn."""
    yield "D", DELETE, state
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        if (kept := kept_as(state, symbol)) is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=None)
def before(after: Vector, symbol: str) -> tuple[Vector, int]:
    """The normalised cost vector in front of a turn, and the minimum taken from it."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(s, symbol)) for s in range(len(NEXT))])
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=1)
def block_table() -> dict[tuple[Vector, str], tuple[Vector, int]]:
    """For every reachable vector and every block of symbols: the vector in front of it and what it adds."""
    table, found = {}, [END]
    for after in found:
        for block in map("".join, product(SYMBOLS, repeat=BLOCK)):
            vector, total = after, 0
            for symbol in reversed(block):
                vector, add = before(vector, symbol)
                total += add
            table[after, block] = vector, total
            if vector not in found:
                found.append(vector)
    return table


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones the letters that sort first."""
    table, head = block_table(), len(symbols) % BLOCK
    ends, total = [END], 0
    for at in range(len(symbols) - BLOCK, head - 1, -BLOCK):
        vector, add = table[ends[-1], symbols[at : at + BLOCK]]
        ends.append(vector)
        total += add
    front = ends[-1]
    for symbol in reversed(symbols[:head]):
        front, add = before(front, symbol)
        total += add
    letters, state = [], 0
    for at in range(head - BLOCK, len(symbols), BLOCK):
        block, inside = symbols[max(at, 0) : at + BLOCK], [(ends.pop(), 0)]
        for symbol in reversed(block):
            inside.append(before(inside[-1][0], symbol))
        for symbol in block:
            here, add = inside.pop()
            after = inside[-1][0]
            while True:
                due = here[state] + add
                choices = [(letter, to, True) for letter, cost, to in _edits(state, symbol) if cost + after[to] == due]
                if INSERT + here[NEXT[state]] == here[state]:
                    choices.append(("I", NEXT[state], False))
                letter, state, done = min(choices)
                letters.append(letter)
                if done:
                    break
    while END[state]:
        state = NEXT[state]
        letters.append("I")
    return total + front[0], "".join(letters)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every conversation's turns in order within one partition, with each turn's fault and symbol.

    The first turn also carries the symbols of the whole conversation. Spark
    sorts and spills; nothing here needs a conversation in memory.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit(" ")), F.coalesce(F.col("role").cast("string"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    # Equal texts are told by digest, which sorts faster than whole texts.
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("\0", "role", "text"), 256))
    rows = rows.withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("seen"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    whole = Window.partitionBy("conv_id").orderBy(*order)
    rows = rows.withColumn("fault", fault).withColumn("symbol", symbol).withColumn("first", F.row_number().over(whole) == 1)
    symbols = F.collect_list("symbol").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("conv_id", "turn", "role", "text", "fault", F.when(F.col("first"), F.array_join(symbols, "")).alias("symbols"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edit of every turn, inserted ones included, in order: conv_id, turn, fault, edit, old_role, role, text, cost.

    ``role`` is the role after the repair, NULL for deleted turns; ``cost`` stands on a conversation's first row.
    """
    ordered = ordered_turns(turns)
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL("turn long, fault string, edit string, old_role string, role string, text string, cost long")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, state, left = "", 0, 0, 0
        for batch in batches:
            made: list[tuple] = []
            for conv, turn, role, text, fault, symbols in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cost = None
                if symbols is not None:
                    cost, letters = cheapest_edits(symbols)
                    at, state, left = 0, 0, len(symbols)
                while letters[at] == "I":
                    state, at = NEXT[state], at + 1
                    made.append((conv, None, None, "I", None, ROLES[state], "", cost))
                    cost = None
                edit, at, left = letters[at], at + 1, left - 1
                new = None
                if edit == "K":
                    state, new = 1 if state == 0 and role[0] == "s" else NEXT[state], role
                elif edit == "R":
                    state = NEXT[state]
                    new = ROLES[state]
                made.append((conv, turn, fault, edit, role, new, text, cost))
                while not left and at < len(letters):
                    state, at = NEXT[state], at + 1
                    made.append((conv, None, None, "I", None, ROLES[state], "", None))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow, strict=True)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: faults found, what the repair costs, its letters and a SHA-256 of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other.
    """
    edits = repaired_turns(turns)
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(f"{', '.join(f'{n} long' for n in counted)}, audit string, repaired_sha256 string")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict = {}

        def close() -> dict:
            numbers, digest, audit = open_["numbers"], open_["digest"], open_["audit"]
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return {"conv_id": open_["conv_id"], "gaps": gaps, **{n: open_[n] for n in counted[1:]}, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for conv, turn, fault, edit, old, role, text, cost in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if cost is not None:
                    if open_:
                        done.append(close())
                    open_ = {"conv_id": conv, "numbers": None, "digest": hashlib.sha256(), "audit": bytearray(), "last": None, "any": False, **dict.fromkeys(counted, 0), "cost": cost}
                open_["audit"] += edit.encode()
                if turn is not None:
                    low, high, n = open_["numbers"] or (turn, None, 0)
                    open_["numbers"] = low, turn, n + (turn != high)
                if fault:
                    open_[fault] += 1
                if edit != "I":
                    if open_["last"] is not None and open_["last"] + old[:1] not in ALTERNATING:
                        open_["illegal"] += 1
                    open_["last"] = old[:1]
                if role is not None:
                    open_["digest"].update((("\n" if open_["any"] else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    open_["any"] = True
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if open_:
            yield pa.RecordBatch.from_pylist([close()], schema=arrow)

    return edits.mapInArrow(run, schema)
