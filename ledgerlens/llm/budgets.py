"""Token counts of texts and of all their prefixes, for length limits and truncation.

A word's tokens follow from those of its prefixes: the last token of a prefix
is the one that stays apart from the last token of the shorter prefix before
it. One pass over a word therefore gives the exact count of every prefix, both
where the word goes on and where it ends there. Words are tabled once per
worker. The count of any prefix of a text is then the sum of its whole words
plus one entry of the word it ends in, so no text is ever encoded again to
answer how much of it fits into a budget.

The vocabulary file holds lower-casing byte-pair merges with word ends. Its
special strings count as one token each where a text holds them.
"""

from __future__ import annotations

import json
import re
from itertools import accumulate

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.workers import held_model

MAX_CACHED = 600_000
WORD_END = "</w>"
_NEVER = 1 << 40
_PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_CONTRACTIONS = frozenset(("'s", "'t", "'re", "'ve", "'m", "'ll", "'d"))


class PrefixTable:
    """Counts of all prefixes of single pieces, from the merges of a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.tree = self._prefix_tree(vocabulary)
        self.joined = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            token = vocabulary[a + b]
            self.rank[token] = rank
            self.halves[token] = (vocabulary[a], vocabulary[b])
        self.pairs: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _prefix_tree(vocabulary: dict[str, int]) -> dict[str, list]:
        """Symbol to [deeper tree, token that goes on, token that ends a word]; ``None`` where there is no token."""
        tree: dict[str, list] = {}
        for token, number in vocabulary.items():
            ends = token.endswith(WORD_END)
            level = tree
            for symbol in token.removesuffix(WORD_END):
                node = level.setdefault(symbol, [{}, None, None])
                level = node[0]
            node[2 if ends else 1] = number
        return tree

    def _apart(self, left: int, right: int) -> bool:
        """Whether neighbours ``left`` and ``right`` stay two tokens.

        Undo their merges, latest first. What meets at the border at any time
        must not merge before the merge undone last.
        """
        before = _NEVER
        while self.joined.get((left, right), _NEVER) >= before:
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:  # of equal merges the left one comes first, so the border wins a tie
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True
        return False

    def _fits(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 4 * MAX_CACHED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._apart(left, right)
        return known

    def counts(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... symbols of ``piece``, each taken as a whole word."""
        size = len(piece)
        last, going_on, ending = [None] * (size + 1), [0] * (size + 1), [0] * size
        for start in range(size):
            before, count = last[start], going_on[start] + 1
            level = self.tree
            for end in range(start, size):
                node = level.get(piece[end])
                if node is None:
                    break
                level, inner, final = node
                if final is not None and not ending[end] and (start == 0 or self._fits(before, final)):
                    ending[end] = count
                if inner is not None and last[end + 1] is None and (start == 0 or self._fits(before, inner)):
                    last[end + 1] = inner
                    going_on[end + 1] = count
        return ending


class TokenCounter(dict):
    """Token counts of texts; the dictionary maps words between spaces to their counts."""

    def __init__(self, definition: str):
        super().__init__()
        parsed = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        self.table = PrefixTable(parsed["model"]["vocab"], merges)
        library = tokenizers.Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        specials = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self.pieces: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        counts = self.pieces.get(piece)
        if counts is None:
            counts = self.table.counts(piece)
            if piece in _CONTRACTIONS:  # shorter prefixes are a quote and letters, two pieces
                quote, letters = self.table.counts("'"), self.table.counts(piece[1:-1])
                counts = [*quote, *(quote[0] + n for n in letters), counts[-1]]
            if len(piece) <= 64:
                if len(self.pieces) >= MAX_CACHED:
                    self.pieces.clear()
                self.pieces[piece] = counts
        return counts

    def _split(self, text: str) -> list[str]:
        """Pieces of a text without special strings, one symbol per UTF-8 byte."""
        if text.isascii() and text.isprintable() and " " not in text:
            return _PLAIN.findall(text.lower())
        return [piece for piece, _ in self.pre_tokenize(self.normalize(text))]

    def _plain_total(self, text: str) -> int:
        return sum(self._piece(piece)[-1] for piece in self._split(text))

    def __missing__(self, word: str) -> int:
        parts = self.special.split(word) if "<" in word else [word]
        total = len(parts) - 1 + sum(self._plain_total(part) for part in parts if part)
        if len(word) <= 64:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[word] = total
        return total

    def total(self, text: str) -> int:
        """Tokens of a whole text."""
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of the first 1, 2, ... code points of a word.

        Inside a character of several code points (a letter and its accents)
        the count is that of the whole character.
        """
        counts: list[int] = []
        done = start = 0
        for match in [*self.special.finditer(word), None]:
            part = word[start : match.start() if match else len(word)]
            counts += [done + n for n in self._part_prefixes(part)]
            if match:
                unfinished = [match.group()[:n] for n in range(1, len(match.group()))]
                counts += [done + self._plain_total(part + cut) for cut in unfinished]
                done += self._plain_total(part) + 1
                counts.append(done)
                start = match.end()
        return counts

    def _part_prefixes(self, part: str) -> list[int]:
        by_byte: list[int] = []
        done = 0
        for piece in self._split(part):
            counts = self._piece(piece)
            by_byte += [done + n for n in counts]
            done += counts[-1]
        if part.isascii() and len(by_byte) == len(part):
            return by_byte
        counts, at = [], 0
        for character in regex.findall(r"\X", part):
            plain = self.normalize(character)
            at += 0 if plain.isspace() else len(plain.encode())
            counts += [by_byte[at - 1] if at else 0] * len(character)
        return counts

    def prefixes(self, text: str) -> list[int]:
        """Tokens of the first 1, 2, ... code points of a text."""
        counts: list[int] = []
        done = 0
        for word in text.replace("\n", " ").split(" "):
            counts += [done + n for n in self.word_prefixes(word)]
            done += self[word]
            counts.append(done)  # the space after the word
        return counts[:-1]

    def fitting(self, text: str, budget: int) -> int:
        """Code points of the longest prefix of at most ``budget`` tokens."""
        words = text.replace("\n", " ").split(" ")
        at = done = 0
        for word, total in zip(words, accumulate(map(self.__getitem__, words))):
            if total > budget:
                fits = [n for n, count in enumerate(self.word_prefixes(word), 1) if done + count <= budget]
                rest = at + max(fits, default=0)
                return rest if budget >= 0 else 0
            at += len(word) + 1
            done = total
        return len(text)


class CountingVocabulary:
    """A vocabulary definition that tasks share: broadcast once, compiled once per worker.

    The definition is a fixed file of a few megabytes on the driver's machine.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())
        self.path = path

    def counter(self) -> TokenCounter:
        return held_model(("counts", self.path), lambda: TokenCounter(self.definition.value))


def measure(text: Column, vocabulary: CountingVocabulary, budget: int) -> Column:
    """Struct of ``n_tokens`` and ``fitting_chars``, the length of the longest prefix within ``budget`` tokens.

    Null and empty texts have no tokens and fit with length 0.
    """

    @F.arrow_udf("struct<n_tokens: bigint, fitting_chars: bigint>")
    def count(texts: pa.Array) -> pa.Array:
        counter = vocabulary.counter()
        totals, fitting = [], []
        for value in texts:
            whole = value.as_py() or ""
            total = counter.total(whole)
            totals.append(total)
            fitting.append(len(whole) if total <= budget else counter.fitting(whole, budget))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())], names=["n_tokens", "fitting_chars"]
        )

    return count.asNondeterministic()(text)


def prefix_counts(text: Column, vocabulary: CountingVocabulary) -> Column:
    """Array whose n-th element is the token count of the first n code points; empty for null.

    ``element_at(counts, n)`` answers for any cut without encoding again.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        counter = vocabulary.counter()
        return pa.array([counter.prefixes(value.as_py() or "") for value in texts], pa.list_(pa.int32()))

    return count(text)
