"""URL filters: all glob rules run at once as one bit-parallel automaton.

Every rule owns a stretch of bits in a row of 64-bit words, one bit for each prefix of the rule.
A step of the Shift-And recurrence moves all rules of all URLs of a batch over one character.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sites by host and start of the path; a site covers its subdomains.
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}

# Kinds of hosts that carry advertising rather than text, for URLs that no site rule covers.
PATTERNS = {"*casino**": "block", "*-bets.**": "block", "*-pills.**": "block", "*.ads-**": "block"}


class GlobAutomaton:
    """Shift-And masks of several globs, each matching a whole string of bytes.

    ``*`` stands for any run without ``/``, ``**`` for any run at all; both may be empty.
    """

    def __init__(self, globs: list[str]):
        steps, loops, self.ends, starts = [], [], [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)
            loops.append("")
            rest = glob.encode()
            while rest:
                if rest[:1] == b"*":
                    wide = rest[:2] == b"**"
                    loops[-1] = "any" if wide or loops[-1] == "any" else "no slash"
                    rest = rest[2:] if wide else rest[1:]
                else:
                    steps.append(rest[0])
                    loops.append("")
                    rest = rest[1:]
            self.ends.append(len(steps) - 1)
        self.n_words = -(-len(steps) // 64)
        self.start = self._bits(starts)
        self.enter = np.array([self._bits([k for k, c in enumerate(steps) if c == b]) for b in range(256)])
        self.stay = np.array([self._bits([k for k, way in enumerate(loops)
                                          if way == "any" or way and b != ord("/")]) for b in range(256)])

    def _bits(self, positions: list[int]) -> np.ndarray:
        words = np.zeros(max(1, self.n_words), np.uint64)
        for k in positions:
            words[k // 64] |= np.uint64(1 << k % 64)
        return words

    def match(self, strings: list[bytes]) -> np.ndarray:
        """A row of booleans for each string, one for each glob."""
        lengths = np.array([len(s) for s in strings], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(strings), np.uint8)
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(strings), 1))
        one, top = np.uint64(1), np.uint64(63)
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        for at, n in enumerate(longer):  # the n strings that reach beyond ``at`` characters
            byte, now = data[first[:n] + at], state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = moved & self.enter[byte] | now & self.stay[byte]
        hits = np.empty((len(strings), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            hits[order, k] = (state[:, end // 64] >> np.uint64(end % 64) & one).astype(bool)
        return hits


def filter_urls(df: DataFrame, url_col: str = "url", sites: dict[str, str] | None = None,
                patterns: dict[str, str] | None = None, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the fitting site ``rule``, the fitting ``pattern`` and the ``verdict``.

    ``sites`` maps a host and start of path (``example.com/en/``) to a verdict; of several that fit,
    the longest decides. Without one, the longest fitting glob of ``patterns`` decides (over a dot,
    the host and the path), else ``default``. The host runs from ``://`` to the next ``/``, ``?`` or ``#``,
    with A-Z in lower case, the path on to ``?`` or ``#``. Null URLs and those without ``://`` have an empty
    host and path. Repeated URLs are judged alike; an empty table gives an empty result. Computed
    columns replace input columns of the same name.
    """
    sites = SITES if sites is None else sites
    patterns = PATTERNS if patterns is None else patterns
    rules = sorted(sites, key=lambda r: (-len(r), r))
    globs = sorted(patterns, key=lambda g: (-len(g), g))
    automaton = GlobAutomaton([*("*." + r + "**" for r in rules), *globs])

    def make():
        def first(hits, names):
            return [names[k] if any_hit else None for k, any_hit in zip(hits.argmax(1).tolist(), hits.any(1))] \
                if names and len(hits) else [None] * len(hits)

        def compute(texts):
            hits = automaton.match(texts)
            return first(hits[:, :len(rules)], rules), first(hits[:, len(rules):], globs)
        return compute

    url = F.col(quoted(url_col))
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({quoted(url_col)}, instr({quoted(url_col)}, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    parts = df.withColumns({"host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, UPPER.lower()),
                            "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})
    parts = parts.withColumn("canonical_url", F.concat(F.lit("."), "host", "path"))
    found = add_text_columns(parts, "canonical_url", make, "rule string, pattern string",
                             keep=[c for c in parts.columns if c != "canonical_url"])
    verdicts = F.create_map(*(F.lit(x) for pair in {**patterns, **sites}.items() for x in pair))
    return found.withColumn("verdict", F.coalesce(verdicts[F.col("rule")], verdicts[F.col("pattern")], F.lit(default)))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(table(spark, root, "pages").select("page_id", "url")).drop("url")
