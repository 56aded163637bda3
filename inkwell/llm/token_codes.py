"""Exact token ids of whole texts, many times faster than encoding each text.

For tokenizers that lower-case, drop white space and never merge across it, a text's ids are
those of its runs without white space, in order. Runs repeat, so each worker remembers them.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from inkwell.session import ensure_importable

# Runs that a worker learns before it forgets those it has not met again, about 250 bytes each.
REMEMBERED = 350_000

# Bytes of texts whose new runs are merged together.
TOGETHER = 2 << 20

# Runs of ASCII and Latin-1 letters, whose parts are found here rather than by the tokenizer.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_tokens(definition: str) -> dict[bytes, bytes]:
    """The vocabulary strings that encode alone as one token, with that token's id.

    Found by encoding every vocabulary string that ends a word; the others never stand alone.
    """
    from tokenizers import Tokenizer, decoders

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    ending, to_text = tokenizer.model.end_of_word_suffix, decoders.ByteLevel()
    known = {to_text.decode([t.removesuffix(ending)]): i for t, i in tokenizer.get_vocab().items()
             if t.endswith(ending)}
    found = tokenizer.encode_batch(list(known), add_special_tokens=False)
    return {text.encode(): np.array([i], "<u4").tobytes() for (text, i), e in zip(known.items(), found)
            if e.ids == [i] and not re.search(r"[A-Z\s]", text)}


class SharedTokenizer:
    """A tokenizer's definition and whole tokens, a few MB, as broadcast to the workers.

    Each worker's :class:`TokenCodes` hang on the broadcast value. So its tasks share them, and they
    are freed once the worker turns to tasks that do not use this broadcast.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.definition = definition
        self.whole = whole_tokens(definition)
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())

    @cached_property
    def codes(self) -> TokenCodes:
        return TokenCodes(self.definition, self.whole)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the :class:`SharedTokenizer` of the definition at ``path``."""
    ensure_importable(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(SharedTokenizer(file.read()))


class TokenCodes:
    """Token ids of texts, as little-endian unsigned 32-bit numbers in one bytes object each.

    ``runs`` remembers the ids of whole runs, ``parts`` those of the parts that the tokenizer cuts
    runs into. New parts are merged together in one call, which costs half of single calls.
    """

    def __init__(self, definition: str, whole: dict[bytes, bytes]):
        from tokenizers import Tokenizer, pre_tokenizers

        self.runs = dict(whole)
        self.whole = whole
        self.older: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        special = {t.content.encode(): i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.at_special = re.compile(b"(" + (b"|".join(map(re.escape, special)) or b"(?!)") + b")")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: as_bytes(chr(i))[0][0] for i in range(0xC0, 0x100)}

    def _merge(self, parts: list[str]) -> None:
        encoding = self.merger.encode(" ".join(parts).translate(self.letters), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        words = np.array(encoding.word_ids)
        ends = [4 * int(e) for e in np.searchsorted(words, np.arange(len(parts)), "right")]
        self.parts.update(zip(parts, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def _learn(self, runs: list[bytes]) -> None:
        cut: dict[bytes, list[str]] = {}
        for run in runs:
            text = run.decode()
            if run.isalpha():
                cut[run] = [text]
            elif text.isascii() and text.isprintable() or PLAIN.fullmatch(text):
                cut[run] = PARTS.findall(text.lower())
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                self.runs[run] = np.array(ids, "<u4").tobytes()
        if new := list({p for parts in cut.values() for p in parts if p not in self.parts}):
            self._merge(new)
        known = self.parts.__getitem__
        self.runs.update((run, b"".join(map(known, parts))) for run, parts in cut.items())

    @staticmethod
    def _groups(texts: list[bytes]):
        start = size = 0
        for k, text in enumerate(texts):
            size += len(text)
            if size >= TOGETHER:
                yield texts[start:k + 1]
                start, size = k + 1, 0
        yield texts[start:]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text; special strings inside a text give their own id."""
        out: list[bytes] = []
        for group in self._groups(texts):
            if len(self.runs) > REMEMBERED + len(self.whole):
                self.older, self.runs, self.parts = self.runs, dict(self.whole), {}
            cut = [self.at_special.split(t) if any(s in t for s in self.special) else [t] for t in group]
            runs = [[part.lower().split() for part in parts[::2]] for parts in cut]
            new = set().union(*(part for text in runs for part in text)).difference(self.runs)
            again = new & self.older.keys()
            self.runs.update((run, self.older[run]) for run in again)
            self._learn(list(new - again))
            known = self.runs.__getitem__
            for parts, text in zip(cut, runs):
                ids = [b"".join(map(known, part)) for part in text]
                for k, special in enumerate(parts[1::2]):
                    ids[k] += self.special[special]
                out.append(b"".join(ids))
        return out
