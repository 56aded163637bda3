"""Conversation repair against a search over all edits, turn by turn. All turns are made up for the test."""

import random
import re

from inkwell.llm import conversation_repair as repair

ORDER = re.compile(r"(s?(ua)+)?")
ROLE = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def plain_version(string):
    """Cheapest edits by trying everything: a dictionary from resulting roles to cost and edits."""
    def with_inserts(ways):
        for _ in range(3):
            for roles, (cost, audit) in list(ways.items()):
                for r in "ua":
                    offer(ways, roles + r, cost + 5, audit + "I")
        return ways

    def offer(ways, roles, cost, audit):
        if re.fullmatch(r"s?(ua)*u?", roles) and (roles not in ways or (cost, audit) < ways[roles]):
            ways[roles] = cost, audit

    ways = with_inserts({"": (0, "")})
    for symbol in string:
        new = {}
        for roles, (cost, audit) in ways.items():
            offer(new, roles, cost + 2, audit + "D")
            if symbol != "x":
                more = 5 if symbol.isupper() else 0
                offer(new, roles + symbol.lower(), cost + more, audit + "K")
                for r in "ua":
                    offer(new, roles + r, cost + more + 1, audit + "R")
        ways = with_inserts(new)
    return min(way for roles, way in ways.items() if ORDER.fullmatch(roles))


def test_edits_equal_a_search_over_all():
    rng = random.Random(2)
    strings = ["", "s", "x", "uauaua", "S", "aaaaaaaa", "oooo", "uuuuuuuuu", "xuxax"]
    strings += ["".join(rng.choice("suaoSUAOxuaua") for _ in range(rng.randrange(9))) for _ in range(400)]
    found = repair.cheapest_edits(strings)
    for s in set(strings):
        assert found[s] == plain_version(s), s


def test_grammar_spells_the_same_strings():
    rng = random.Random(3)
    strings = ["", "uuuuuuu" * 9, *("".join(rng.choice("uax") for _ in range(rng.randrange(40))) for _ in range(100))]
    sequences, rules = repair.compress(strings, 4)

    def spell(symbol):
        rule = rules[symbol]
        return rule if isinstance(rule, str) else spell(rule[0]) + spell(rule[1])

    assert any(isinstance(r, tuple) for r in rules)
    assert ["".join(map(spell, s)) for s in sequences] == strings


def test_very_long_conversation():
    cost, audit = repair.cheapest_edits(["ua" * 50_000 + "U"])["ua" * 50_000 + "U"]
    assert (cost, audit) == (2, "K" * 100_000 + "D")


def faults_and_roles(rows):
    """Gaps, faults, wrong neighbours and symbols of one conversation's rows."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, counts, symbols = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), ""
    for _, _, role, text in rows:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        body = text.strip(" \t\n\v\f\r")
        if not body:
            fault, symbol = "blank", "x"
        elif (role, text) in seen:
            fault, symbol = "duplicate", "x"
        elif body[-1] not in ".!?":
            fault, symbol = "truncated", initial.upper()
        else:
            fault, symbol = None, initial
        seen.add((role, text))
        symbols += symbol
        if fault:
            counts[fault] += 1
    numbers = [t for known, t, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, counts, illegal, symbols, rows


def test_equals_plain_version_on_odd_conversations(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "Yes.", "No?\n", "cut off", "Yes.", "a ", "wow!  ", "é😀."]
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts))
            for c in [*range(80), None] for _ in range(rng.randrange(1, 8))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, turns int").repartition(3)
    found = {r.conv_id: r for r in repair.repair_conversations(df).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        gaps, counts, illegal, symbols, own = faults_and_roles([r[1:] for r in rows if r[0] == conv])
        assert (got.gaps, got.blank, got.duplicate, got.truncated, got.illegal) == (gaps, *counts.values(), illegal), conv
        assert (got.cost, got.audit) == plain_version(symbols), symbols
        # Follow the edits by hand.
        want, left = [], list(own)
        for edit in got.audit:
            row = left.pop(0) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                role = row[2] if edit == "K" else "assistant" if want and want[-1][0] == "user" else "user"
                want.append((role, row[3]))
        assert [tuple(t) for t in got.repaired] == want
        assert ORDER.fullmatch("".join(r[:1] for r, _ in want))
    assert repair.repair_conversations(df.limit(0)).count() == 0
