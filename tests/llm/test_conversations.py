import hashlib
import heapq
import random
import re

from tessera.llm import conversations

# All turns in this file are made up.


def sound(roles: str) -> bool:
    return re.fullmatch(r"(s?(ua)+)?", roles) is not None


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost and edits for turns of (initial, must go, truncated), by trying all edits in the order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and sound(roles):
            return cost, edits
        # Only the last role written matters for what may follow, and whether there is one.
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        for new in "ua":
            if new == ("a" if roles[-1:] == "u" else "u"):
                heapq.heappush(heap, (cost + 2, edits + "I", at, roles + new))
                if at < len(turns) and not turns[at][1]:
                    heapq.heappush(heap, (cost + 2 + turns[at][2], edits + "R", at + 1, roles + new))
        if at < len(turns):
            initial, gone, truncated = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if not gone and (initial == ("a" if roles[-1:] == "u" else "u") or initial == "s" and not roles):
                heapq.heappush(heap, (cost + truncated, edits + "K", at + 1, roles + initial))
    raise AssertionError


def brute_force(rows: list[tuple]) -> tuple:
    """The report on one conversation, for rows of (turn, role, text) in order."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        core = text.strip(" \t\n\v\f\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits = cheapest(turns)
    written, left = [], iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            expected = "assistant" if written and written[-1][0] == "u" else "user"
            written.append(f"{role if edit == 'K' else expected}:{text}")
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(written).encode()).hexdigest())


def test_reports_equal_brute_force(spark):
    rnd, rows = random.Random(5), []
    for conv in range(400):
        turn = 0
        for _ in range(rnd.randint(1, 11)):
            turn += rnd.choice((1, 1, 1, 2, 4))
            rows.append((conv, turn, rnd.choice(("user", "assistant", "system", "tool", " ")),
                         rnd.choice(("Yes.", "No!", "So", "", " \t", "Why? ", "é…")), "extra"))
    got = {r[0]: tuple(r)[1:] for r in conversations.conversation_reports(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string")).collect()}
    for conv in range(400):
        assert got[conv] == brute_force([r[1:4] for r in rows if r[0] == conv]), conv


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "And")]
    found = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r)[2:] for r in found.orderBy("step").collect()] == [
        ("K", "system", "Be brief.", 0, "system", None),
        ("I", "user", "", None, None, None),
        ("K", "assistant", "Hello.", 1, "assistant", None),
        ("D", None, None, 2, "assistant", "duplicate"),
        ("D", None, None, 5, "user", "truncated"),
    ]


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (2, None, "user", "A."), (2, None, "user", "A."), (2, 0, None, "B."), (3, 0, "", "C.")]
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["audit"]) for r in conversations.conversation_reports(
        spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: (0, 1, 0, "DKI"), 2: (0, 0, 1, "KDR"), 3: (0, 0, 0, "D")}
    assert conversations.conversation_reports(spark.createDataFrame([], schema)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(30_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = conversations.conversation_reports(turns).first()
    assert (row["audit"], row["cost"]) == ("K" * 30_001 + "I", 2)
