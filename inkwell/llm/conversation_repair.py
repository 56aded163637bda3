"""Conversation repair: the cheapest edits that give every conversation a proper order of turns.

A turn's role and fault make one symbol, so a conversation is a short string. What a symbol can do to the state
of the turn order is a matrix of costs and edits, and a product of such matrices, with the minimum for the sum,
does the same for a string. Pairs of symbols that recur in many conversations become rules of a grammar.
Each rule's matrix is computed once, from those of its two parts, and shared by all of them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted

# States: nothing yet, after a system turn, a user's, an assistant's. A conversation may be empty, or has
# an optional system turn and then pairs of user and assistant.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
FINAL = (0, 3)

# The only role that a changed or inserted turn can have in a state.
WANTED_ROLE = ["user", "user", "assistant", "user"]

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Symbols: initial of the role (other roles: o), upper case for truncated turns; turns that must go.
GONE = "x"

# A pair becomes a rule if it occurs so often among the conversations handled together.
LEAST_USES = 8


def comes_before(a, b) -> bool:
    """Whether rope ``a`` spells a lesser string than ``b``. Ropes are strings or pairs of ropes."""
    left, right = [a], [b]
    while left and right:
        p, q = left.pop(), right.pop()
        if p is q:
            continue
        if isinstance(p, tuple) or isinstance(q, tuple):
            for stack, rope in ((left, p), (right, q)):
                stack.extend(reversed(rope) if isinstance(rope, tuple) else (rope,))
            continue
        n = min(len(p), len(q))
        if p[:n] != q[:n]:
            return p < q
        left.extend([p[n:]] if p[n:] else [])
        right.extend([q[n:]] if q[n:] else [])
    return not left and any(spelled(rope) for rope in right)


def spelled(rope) -> str:
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, tuple):
            stack.extend(reversed(top))
        else:
            parts.append(top)
    return "".join(parts)


def cheaper(one, other):
    """The lesser of two ``(cost, rope)``, either of which may be missing."""
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return min(one, other, key=lambda e: e[0])
    return other if comes_before(other[1], one[1]) else one


def product(a: list, b: list) -> list:
    """Cheapest ways from state to state through ``a`` and then ``b``."""
    result = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            if a[i][k] is not None:
                cost, rope = a[i][k]
                for j in range(4):
                    if b[k][j] is not None:
                        result[i][j] = cheaper(result[i][j], (cost + b[k][j][0], (rope, b[k][j][1])))
    return result


def inserts() -> list:
    """Any number of inserted user and assistant turns."""
    one = [[(0, "") if i == j else (INSERT, "I") if j in (NEXT[i].get("u"), NEXT[i].get("a")) else None for j in range(4)]
           for i in range(4)]
    two = product(one, one)
    return product(two, two)


def edits(symbol: str) -> list:
    """What may happen at one turn: it stays, changes its role or goes, after any inserted turns."""
    matrix = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if symbol != GONE:
        more = TRUNCATED if symbol.isupper() else 0
        for state, roles in enumerate(NEXT):
            for role, after in roles.items():
                if role == symbol.lower():
                    matrix[state][after] = cheaper(matrix[state][after], (KEEP + more, "K"))
                if role != "s":
                    matrix[state][after] = cheaper(matrix[state][after], (REROLE + more, "R"))
    return product(inserts(), matrix)


def compress(strings: list[str], least: int = LEAST_USES) -> tuple[list[list[int]], list]:
    """Strings over the symbols of a grammar, and for each symbol its character or its pair of symbols.

    The commonest pair of neighbours is replaced everywhere, again and again, while it occurs ``least`` times.
    """
    letters = sorted(set("".join(strings)))
    rules: list = list(letters)
    codes = np.array([letters.index(c) for s in strings for c in s], np.int64)
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    while len(codes) > 1:
        pairs = np.where(owner[1:] == owner[:-1], codes[:-1] << 32 | codes[1:], -1)
        values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(values) or counts.max() < least:
            break
        best = int(values[counts.argmax()])
        at = np.flatnonzero(pairs == best)
        # Of overlapping occurrences, as in a row of equal symbols, every other one counts.
        fresh = np.diff(at, prepend=-2) > 1
        at = at[(np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 0]
        if len(at) < max(2, least // 2):
            break
        codes[at] = len(rules)
        rules.append((best >> 32, best & 0xFFFFFFFF))
        codes, owner = np.delete(codes, at + 1), np.delete(owner, at + 1)
    cuts = np.searchsorted(owner, np.arange(1, len(strings)))
    return [part.tolist() for part in np.split(codes, cuts)], rules


def cheapest_edits(strings: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of each distinct string: K(eep), R(erole), D(elete) and I(nsert), the least if several are cheapest."""
    strings = sorted(set(strings))
    sequences, rules = compress(strings)
    matrices: list = []
    for rule in rules:
        matrices.append(edits(rule) if isinstance(rule, str) else product(matrices[rule[0]], matrices[rule[1]]))
    behind, found = inserts(), {}
    for string, sequence in zip(strings, sequences):
        level = [*(matrices[s] for s in sequence), behind]
        while len(level) > 1:
            level = [product(*level[k:k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
        best = None
        for state in FINAL:
            best = cheaper(best, level[0][0][state])
        found[string] = best[0], spelled(best[1])
    return found


def repaired_turns(string: str, audit: str) -> list[dict]:
    """For each turn of the result its place before (null if inserted) and its role (null if kept)."""
    state, at, turns = 0, 0, []
    for edit in audit:
        if edit == "K":
            turns.append({"place": at, "role": None})
            state = NEXT[state][string[at].lower()]
        elif edit != "D":
            turns.append({"place": at if edit == "R" else None, "role": WANTED_ROLE[state]})
            state = NEXT[state][WANTED_ROLE[state][0]]
        at += edit != "I"
    return turns


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair, and the ``repaired`` turns.

    Turns are blank, repeat an earlier role and text, or end without a full stop, question or exclamation mark;
    the first fault counts. ``blank``, ``duplicate`` and ``truncated`` count them, ``illegal`` the neighbours
    whose roles do not follow each other, ``gaps`` the numbers missing between the first turn and the last.
    Blank and duplicate turns go. ``audit`` has one letter for each edit, ``cost`` their sum, and ``repaired``
    is an array of ``struct(role, text)``.

    Turns are ordered by number (nulls first), then role and text, so ties have one result. Null roles and
    texts count as empty, repeated rows as duplicates, and rows without a conversation form one. An empty
    table gives an empty result, and further columns are ignored.
    """
    def told(name: str) -> Column:
        return F.coalesce(F.col(quoted(name)), F.lit(""))

    rows = turns.select(F.col(quoted(conv_col)).alias("conv"), F.col(quoted(turn_col)).alias("turn"),
                        told(role_col).alias("role"), told(text_col).alias("text")).repartition("conv")
    # Both steps below need each conversation in one place, so they share this one shuffle.
    earlier = F.expr("row_number() over (partition by conv, role, text order by turn) > 1")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    marked = rows.withColumn("again", earlier).select("conv", F.struct("turn", "role", "text", "again", fault.alias("fault")).alias("t"))
    grouped = marked.groupBy("conv").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def symbol(turn: Column) -> Column:
        initial = F.when(F.left(turn["role"], F.lit(1)).isin("s", "u", "a"), F.left(turn["role"], F.lit(1))).otherwise("o")
        return F.when(turn["fault"].isin("blank", "duplicate"), GONE).when(turn["fault"] == "truncated", F.upper(initial)).otherwise(initial)

    def faults(name: str) -> Column:
        return F.size(F.filter("turns", lambda t: t["fault"] == name)).cast("bigint").alias(name)

    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.array_max(numbers).cast("bigint") - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = F.transform("turns.role", lambda r: F.left(r, F.lit(1)))
    steps = F.zip_with(initials, F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    illegal = F.filter(steps, lambda s: s.isNotNull() & ~s.isin("su", "ua", "au"))
    judged = grouped.select("conv", "turns", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), *map(faults, ("blank", "duplicate", "truncated")),
                            F.size(illegal).cast("bigint").alias("illegal"), F.array_join(F.transform("turns", symbol), "").alias("symbols"))

    def make():
        def compute(texts):
            strings = [t.decode() for t in texts]
            found = cheapest_edits(strings)
            costs, audits = zip(*(found[s] for s in strings)) if strings else ((), ())
            return costs, audits, [repaired_turns(s, a) for s, a in zip(strings, audits)]
        return compute

    solved = add_text_columns(judged, "symbols", make, "cost bigint, audit string, plan array<struct<place:int,role:string>>")
    repaired = F.transform("plan", lambda p: F.struct(
        F.coalesce(p["role"], F.get("turns.role", p["place"])).alias("role"),
        F.coalesce(F.get("turns.text", p["place"]), F.lit("")).alias("text")))
    return solved.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                         repaired.alias("repaired"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Repair all conversations and digest the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"]))
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
