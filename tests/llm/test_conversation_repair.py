import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from inflow.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, Fault string"


def plain_repair(turns):
    """Cheapest cost, first letters and repaired turns of one conversation, by trying every edit."""
    order = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(maxsize=None)
    def best(i, last, inserts):
        options = []
        if i == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        if inserts < 3:
            cost, letters, left = best(i, order[last], inserts + 1)
            options.append((cost + 3, "I" + letters, ((names[order[last]], ""), *left)))
        if i < len(turns):
            role, text, must_go, cut = turns[i]
            cost, letters, left = best(i + 1, last, 0)
            options.append((cost + 4, "D" + letters, left))
            if not must_go:
                if role[:1] == order[last] or (role[:1] == "s" and last == ""):
                    cost, letters, left = best(i + 1, role[:1], 0)
                    options.append((cost + 3 * cut, "K" + letters, ((role, text), *left)))
                cost, letters, left = best(i + 1, order[last], 0)
                options.append((cost + 3 + 3 * cut, "R" + letters, ((names[order[last]], text), *left)))
        return min(options, default=(10**6, "", ()))

    return best(0, "", 0)


def plain_report(rows):
    found, talks = {}, defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in talks.items():
        turns.sort()
        counts, seen, marked = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
        for *_, role, text in turns:
            words = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {n for given, n, *_ in turns if given}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, left = plain_repair(tuple(marked))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        found[conv] = (gaps, *counts.values(), illegal, cost, audit, digest)
    return found


def made_up_turns():
    """Made-up chat turns with every kind of damage, NULLs, ties and repeated rows."""
    rnd = random.Random(11)
    rows = [(900, None, None, None), (900, None, "user", "No number."), (901, 3, "tool", "Other role."), (None, 1, "user", "No id.")]
    for conv in range(250):
        for turn in range(rnd.randint(1, 14)):
            if rnd.random() < 0.9:
                role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
                text = rnd.choice(["Yes.", "No!", "cut off", "", " \n", None, f"Turn {turn}. ", f"Turn {turn}?\n", "é."])
                rows += [(conv, rnd.choice([turn, turn, None]), role, text)] * rnd.choice([1, 1, 1, 2])
    return rows


def test_repairs_equal_those_of_trying_every_edit(spark):
    rows = made_up_turns()
    got = repair_report(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == plain_report(rows)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 7, 400])
def test_every_length_gives_a_valid_conversation(length):
    rnd = random.Random(length)
    for _ in range(50):
        symbols = "".join(rnd.choices("xsuaoSUAO", k=length))
        cost, letters = cheapest_edits(symbols)
        assert sum(c != "I" for c in letters) == length
        assert cost <= 4 * length


def test_a_long_conversation_spans_arrow_batches(spark):
    # Made-up turns, more than one batch holds.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(25_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    (only,) = repair_report(turns).collect()
    assert (only.cost, only.audit) == (0, "K" * 25_000)
    assert repaired_turns(turns).where("edit = 'K' AND role = old_role").count() == 25_000


def test_no_turns_give_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
