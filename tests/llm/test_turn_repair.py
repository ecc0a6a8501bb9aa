"""Conversation repair against a plain search for the cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from streamstats.llm import queries, turn_repair
from streamstats.llm.turn_repair import cheapest_edits

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """(cost, audit, repaired turns) of ``turns``, each (letter, role, text), by trying all edits in order of cost and audit."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        due = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 3, audit + "I", at, due[0], (*out, f"{due}:")))
        if at == len(turns):
            continue
        letter, role, text = turns[at]
        heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, last, out))
        if letter != "-":
            extra = 3 * letter.isupper()
            if letter.lower() == due[0] or (letter.lower() == "s" and not last):
                heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, letter.lower(), (*out, f"{role}:{text}")))
            heapq.heappush(waiting, (cost + extra + 3, audit + "R", at + 1, due[0], (*out, f"{due}:{text}")))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(400):
        turns = "".join(rng.choice("suaxSUAX-") for _ in range(rng.choice([0, 1, 2, 3, 6, 9, 20, 40])))
        assert cheapest_edits(turns) == cheapest([(t, "", "") for t in turns])[:2]


def test_conversations_are_repaired(spark):
    rng = random.Random(6)
    texts = ["Hi.", "Why?", "cut sh", "", " \n", None, "a b c", "Ünï!", "Hi. "]
    rows = [(c if c else None, rng.choice([None, 0, 1, 2, 5]) if c % 3 else t, rng.choice(["user", "assistant", "system", "tool", "", None]),
             rng.choice(texts), "clash") for c in range(40) for t in range(rng.randrange(1, 9))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(frame.repartition(5)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, result in found.items():
        own = [(t, " " if role is None else role, " " if text is None else text) for c, t, role, text, _ in rows if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, *(x.encode() for x in r[1:])))
        faults, letters, seen = {"-": 0, "=": 0, "~": 0}, [], set()
        for _, role, text in own:
            core, known = text.strip(SPACE), role[:1] if role[:1] in ("s", "u", "a") else "x"
            fault = "-" if not core else "=" if (role, text) in seen else "~" if core[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] = faults.get(fault, 0) + 1
            letters.append(("-" if fault in ("-", "=") else known.upper() if fault else known, role, text))
        numbers = [t for t, *_ in own if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, out = cheapest(letters)
        digest = sha256("\n".join(out).encode()).hexdigest()
        assert result == (gaps, faults["-"], faults["="], faults["~"], illegal, cost, audit, digest)


def test_no_turns_give_no_plans(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.plan_repairs(none).count() == 0
