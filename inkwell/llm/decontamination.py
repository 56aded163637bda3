"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every word sequence that occurs in any item. A document's words are
streamed through it once, which gives at each word the longest item sequence ending there, so
overlaps of any length are found in time linear in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, table

# Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))

# Words in one automaton, which takes about 1 KB of memory per word. More items make more passes.
BLOCK_WORDS = 200_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items.

    ``window`` consecutive words of an item are a match; an item of fewer words matches whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._label(items)
        self.least = min([window, *(len(w) for _, w in items if w)])

    def _new(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of ``parent``'s longest sequence plus ``word``, cloned off if it has longer ones."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        clone = self._new(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:  # an earlier item has this sequence
            return self._split(last, word)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _label(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Attach to each state the items whose window or whole text ends there."""
        size = len(self.link)
        own_short: dict[int, list] = {}
        self.full: dict[int, set[str]] = {}
        self.anchor = [0] * size  # the state that holds the last ``window`` words of a longer match
        order = sorted(range(1, size), key=self.length.__getitem__)
        for s in order:
            if self.length[s] >= self.window:
                up = self.link[s]
                self.anchor[s] = s if self.length[up] < self.window else self.anchor[up]
        for item, words in items:
            s = 0
            for n, word in enumerate(words, 1):
                s = self.next[s][word]
                if n >= self.window:
                    self.full.setdefault(self.anchor[s], set()).add(item)
            if 0 < len(words) < self.window:
                own_short.setdefault(s, []).append((len(words), item))
        self.short: list[tuple] = [()] * size
        for s in order:
            above = self.short[self.link[s]]
            self.short[s] = (*own_short[s], *above) if s in own_short else above

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged ``[start, end)`` word ranges that lie in a match, and the items matched."""
        edges, link, length, window, least = self.next, self.link, self.length, self.window, self.least
        root = here = edges[0]
        spans: list[list[int]] = []
        items: set[str] = set()
        state = n = 0
        for i, word in enumerate(words):
            to = here.get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = edges[state].get(word)
                if to is None:
                    n, here = 0, root
                    continue
                n = length[state]
            n += 1
            state, here = to, edges[to]
            if n < least:
                continue
            reach = 0
            for size, item in self.short[state]:
                if n >= size:
                    items.add(item)
                    reach = max(reach, size)
            if n >= window:
                items |= self.full[self.anchor[state]]
                reach = window
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, items


def automata(items: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of at most ``BLOCK_WORDS`` words (or one item)."""
    block, size = [], 0
    for item, text in items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")),
                                   F.encode(F.col(text_col), "UTF-8")).toLocalIterator():
        words = words_of(bytes(text or b""))
        if block and size + len(words) > BLOCK_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield ItemAutomaton(block, window)


def find_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", window: int = 13, one_in: int = 20,
                    keep: list[str] | None = None) -> DataFrame:
    """Mark the words of each document that also stand in a test item.

    Adds ``n_words``, ``n_hit`` (words inside a matched window), ``hit_spans`` (merged word ranges,
    end exclusive), ``item_ids`` (distinct, sorted as strings) and ``contaminated`` (some word is
    hit, and at least one word ``one_in`` is). Items are compared in blocks of bounded
    size, one pass over the documents each, without a shuffle. Null and empty texts have no words
    and are clean; an empty item table leaves all documents clean; repeated items count once; a
    null item id counts as an empty one. Computed columns replace input columns of the same name.
    """
    kept = list(docs.columns if keep is None else keep)
    schema = "n_words bigint, hit_spans array<array<bigint>>, item_ids array<string>"
    found = docs
    blocks = automata(items, item_col, item_text_col, window)
    automaton, k = next(blocks), 0
    while automaton is not None:
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        automaton = next(blocks, None)

        def make(shared=shared):
            matcher = shared.value

            def compute(texts, earlier_spans=None, earlier_items=None):
                n_words, spans, ids = [], [], []
                for row, text in enumerate(texts):
                    words = words_of(text)
                    found_spans, found_items = matcher.matches(words)
                    if earlier_spans is not None:
                        found_spans = merged([*earlier_spans[row], *found_spans])
                        found_items |= set(earlier_items[row])
                    n_words.append(len(words))
                    spans.append(found_spans)
                    ids.append(sorted(found_items))
                return n_words, spans, ids
            return compute

        found = add_text_columns(found, text_col, make, schema, extra=("hit_spans", "item_ids") if k else (),
                                 keep=list(dict.fromkeys([*kept, text_col])) if automaton else kept)
        k += 1
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    found = found.withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(map(list, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def remove_spans(marked: DataFrame, text_col: str = "text", min_words: int = 13) -> DataFrame:
    """Cut marked passages of at least ``min_words`` words out of contaminated documents.

    ``marked`` comes from :func:`find_test_items`. Clean documents keep their text unchanged.
    """
    import re

    def make():
        def compute(texts, all_spans, contaminated):
            cleaned = []
            for text, spans, bad in zip(texts, all_spans, contaminated):
                spans = [s for s in spans if s[1] - s[0] >= min_words] if bad else []
                if spans:
                    at = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLDED))]
                    cuts = [0, *(x for a, b in spans for x in (at[a][0], at[b - 1][1])), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                cleaned.append(text.decode())
            return (cleaned,)
        return compute

    return add_text_columns(marked, text_col, make, "clean_text string", extra=("hit_spans", "contaminated"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's overlap with the benchmark: 13-word windows, contaminated from 5 % on."""
    found = find_test_items(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
