"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. :func:`repair_conversations` finds the cheapest edits that make
one: turns are kept, given the other role, deleted, or inserted without text.

The cheapest edits come from a dynamic programme over four states, solved by the
Four-Russians method: for every block of turns and every vector of costs that can
follow it, relative to the least of them, the vector before the block is tabulated
once. A conversation is then read block by block from its end, and each block is
opened up again to follow the cheapest edits from the start, which settles ties.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, RENAME = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
TRUNCATED_COST = 1
WHITE = " \t\n\v\f\r"

# States: nothing written yet, after the system turn, after a user and after an
# assistant turn. NEXT and ROLE tell which turn may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT, ROLE = (USER, USER, ASSISTANT, USER), ("user", "user", "assistant", "user")
#: Cost of ending in each state: a pair that has begun must be finished.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

#: Symbols are twice the place of a role's initial here, plus 1 for a turn that is cut off; then
#: one for turns that must go, and one for no turn at all, which fills up the first block.
INITIALS = "uas?"
GONE, NOTHING, SYMBOLS, BLOCK = 8, 9, 10, 3

REPAIRED = ("conv_id long, step long, edit string, role string, text string, turn long, old_role string, fault string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
OUTPUT_ROWS, OUTPUT_CHARS = 4_096, 4_000_000


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state, in the order of the edits' letters: (edit, cost, next state)."""
    found = [(DELETE, COSTS[DELETE], state)]
    if symbol < GONE:
        initial, extra = INITIALS[symbol >> 1], TRUNCATED_COST * (symbol & 1)
        if initial == ROLE[state][0]:
            found.append((KEEP, extra, NEXT[state]))
        elif initial == "s" and state == START:
            found.append((KEEP, extra, SYSTEM))
        found.append((RENAME, COSTS[RENAME] + extra, NEXT[state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn to the end, from those after it."""
    if symbol == NOTHING:
        return after
    costs = [min(cost + after[end] for _, cost, end in _edits(symbol, state)) for state in range(4)]
    for _ in range(2):  # a second insertion can only complete a pair
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Blocks:
    """The table of blocks, and the edits of those opened so far."""

    def __init__(self) -> None:
        self.vectors, steps, numbers = [END], [], {END: 0}
        for vector in self.vectors:  # grows until no turn leads to a new vector
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append(numbers[costs])
            steps.append(row)
        step = np.array(steps)
        before = step
        for _ in range(BLOCK - 1):  # one more turn in front of each block
            before = step[before].transpose(0, 2, 1).reshape(len(step), -1)
        #: Number of the vector before a block, by that of the vector after it and the block's number.
        self.before = before.astype(np.int32)
        self._opened: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _open(self, block: int, after: int, state: int) -> tuple[str, int]:
        """The edits within a block from a state on, and the state after it."""
        if (block, after, state) not in self._opened:
            symbols = [block // SYMBOLS ** i % SYMBOLS for i in reversed(range(BLOCK))]
            costs = [self.vectors[after]]
            for symbol in reversed(symbols):
                costs.insert(0, _before(symbol, costs[0]))
            edits, end = "", state
            for i, symbol in enumerate(symbols):
                while symbol != NOTHING:
                    options = [(edit, end_) for edit, cost, end_ in _edits(symbol, end) if cost + costs[i + 1][end_] == costs[i][end]]
                    if COSTS[INSERT] + costs[i][NEXT[end]] == costs[i][end]:
                        options.append((INSERT, NEXT[end]))
                    edit, end = min(options)
                    edits += edit
                    if edit != INSERT:
                        break
            self._opened[block, after, state] = edits, end
        return self._opened[block, after, state]

    def cheapest(self, symbols: np.ndarray) -> Iterator[str]:
        """The edits of a conversation in pieces; of equally cheap ones those first in the alphabet."""
        if not len(symbols):
            return
        padded = np.concatenate([np.full(-len(symbols) % BLOCK, NOTHING), symbols]).reshape(-1, BLOCK)
        blocks = (padded @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
        after = array("i", [0])
        for block in reversed(blocks):
            after.append(self.before[after[-1], block])
        state = START
        for i, block in enumerate(blocks):
            edits, state = self._open(block, after[len(blocks) - 1 - i], state)
            yield edits
        yield INSERT * (END[state] // COSTS[INSERT])


def _rows(tables: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for table in tables:
        yield from zip(*(column.to_pylist() for column in table.columns), strict=True)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, f.type) for column, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    full, size = [], 0
    for row in rows:
        full.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(full) == OUTPUT_ROWS or size > OUTPUT_CHARS:
            yield _table(full, schema)
            full, size = [], 0
    if full:
        yield _table(full, schema)


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in ddl.split(","))])


def _repair(rows: Iterator[tuple], blocks: Blocks) -> Iterator[tuple]:
    """Rows of REPAIRED from (conv_id, is_text, turn, same, symbol, role, text), where all
    symbols of a conversation come before its texts."""
    for conv_id, own in groupby(rows, itemgetter(0)):
        symbols, same, faults, edits, step, state = bytearray(), array("q"), b"", iter(()), 0, START
        for _, is_text, turn, key, symbol, role, text in own:
            if not is_text:
                symbols.append(symbol)
                same.append(key)
                continue
            if not step and not faults:
                codes = np.frombuffer(symbols, np.uint8).astype(np.int64)
                repeated = np.ones(len(codes), bool)
                repeated[np.unique(np.frombuffer(same, np.int64), return_index=True)[1]] = False
                faults = np.select([codes == GONE, repeated, codes % 2 == 1], [1, 2, 3], 0).astype(np.uint8).tobytes()
                edits = (edit for piece in blocks.cheapest(np.where(repeated, GONE, codes)) for edit in piece)
                left = iter(faults)
            for edit in edits:
                new_role, new_text = None, None
                if edit != DELETE:
                    new_role, new_text = (role if edit == KEEP else ROLE[state]), ("" if edit == INSERT else text)
                    state = SYSTEM if edit == KEEP and state == START and role[0] == "s" else NEXT[state]
                if edit == INSERT:
                    yield conv_id, step, edit, new_role, new_text, None, None, None
                else:
                    yield conv_id, step, edit, new_role, new_text, turn, role, (None, "blank", "duplicate", "truncated")[next(left)]
                step += 1
                if edit != INSERT:
                    break
        for edit in edits:
            yield conv_id, step, edit, ROLE[state], "", None, None, None
            state, step = NEXT[state], step + 1


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest edits that make every conversation in ``turns`` (conv_id, turn, role, text) sound.

    Turns are read in the order of ``turn``, NULL first; those with the same number are
    ordered by a hash of role and text. A role counts by its first letter. NULL roles
    and texts count as one blank. Each turn has one fault at most: ``blank`` (nothing
    but white space), ``duplicate`` (role and text occurred earlier in the conversation)
    or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns
    are always deleted. Deleting costs 3, inserting a turn without text and changing a
    role 2, leaving a truncated turn 1. Of equally cheap edits those whose letters come
    first in the alphabet count. Other columns are ignored.

    Returns a row per edit: conv_id, step (from 0), edit (K, R, D or I), role and text
    after it (NULL if deleted), and turn, old_role and fault before it (NULL if
    inserted). The kept rows in the order of ``step`` are the repaired conversation.

    One task reads a conversation in order. It holds some bytes for each turn, but
    never its texts, which are sorted by Spark to come after all symbols.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    end = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    initial = F.position(F.substring(role, 1, 1), F.lit(INITIALS[:-1]))
    place = F.when((initial > 0) & (role != ""), initial - 1).otherwise(len(INITIALS) - 1)
    symbol = F.when(end == "", GONE).otherwise(2 * place + F.when(end.isin(".", "!", "?"), 0).otherwise(1))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.xxhash64(role, text).alias("same"), symbol.cast("int").alias("symbol"), role.alias("role"), text.alias("text"))
    none = F.lit(None).cast("string")
    both = rows.select("conv_id", "turn", "same", F.explode(F.array(
        F.struct(F.lit(False).alias("is_text"), F.col("symbol"), none.alias("role"), none.alias("text")),
        F.struct(F.lit(True).alias("is_text"), F.col("symbol"), F.col("role"), F.col("text")))).alias("part"))
    schema, blocks = _schema(REPAIRED), Blocks()
    return (both.select("conv_id", "part.is_text", "turn", "same", "part.symbol", "part.role", "part.text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "is_text", "turn", "same")
            .mapInArrow(lambda tables: _tables(_repair(_rows(tables), blocks), schema), REPAIRED))


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of REPORT from rows of REPAIRED in order."""
    for conv_id, own in groupby(rows, itemgetter(0)):
        digest, audit, faults = hashlib.sha256(), bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        distinct = illegal = cost = written = 0
        for _, _, edit, role, text, turn, old_role, fault in own:
            audit += edit.encode()
            cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            if edit != DELETE:
                digest.update(f"{chr(10) * (written > 0)}{role}:{text}".encode())
                written += 1
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = (turn if first is None else first), turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation on what :func:`repair_conversations` finds and does.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the
    number of blank, duplicate and truncated turns, illegal (neighbours whose roles
    can't follow each other), the cost of the edits, their letters in order (audit), and
    the SHA-256 of the repaired conversation as lines of ``role:text``.
    """
    schema = _schema(REPORT)
    return repair_conversations(turns).mapInArrow(lambda tables: _tables(_report(_rows(tables)), schema), REPORT)
