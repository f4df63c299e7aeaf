"""Language identification by cross-parsing with suffix automata.

Each language is described by a suffix automaton over the words of a small
labelled sample. A text is parsed greedily into the longest phrases that occur
in that sample; text of the same language needs few phrases, other text many.
The language with the fewest phrases per letter wins.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import held_model

UNDETERMINED = "und"
# The labelled sample: at most this many texts per language, each at most this long.
SAMPLE_TEXTS = 200
SAMPLE_TEXT_CHARS = 20_000
MAX_CACHED_WORDS = 300_000
_LETTERS = re.compile(r"[^\W\d_]+")
_FIELD = 40  # bits per language in a packed phrase count


class SuffixAutomaton:
    """All substrings of a set of words; answers how far a text matches one of them."""

    def __init__(self, words: set[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for word in sorted(words):
            last = 0
            for letter in word:
                last = self._extend(last, letter)

    def _add(self, moves: dict[str, int], link: int, length: int) -> int:
        self.moves.append(moves)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _split(self, state: int, letter: str, target: int) -> int:
        """The state for exactly the strings one letter longer than ``state``'s."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._add(dict(self.moves[target]), self.links[target], self.lengths[state] + 1)
        self.links[target] = copy
        while state >= 0 and self.moves[state].get(letter) == target:
            self.moves[state][letter] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, letter: str) -> int:
        known = self.moves[last].get(letter)
        if known is not None:
            return self._split(last, letter, known)
        new = self._add({}, 0, self.lengths[last] + 1)
        state = last
        while state >= 0 and letter not in self.moves[state]:
            self.moves[state][letter] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, letter, self.moves[state][letter])
        return new

    def phrases(self, word: str) -> int:
        """Phrases in the greedy parse of ``word``; an unseen letter is a phrase of its own."""
        count, state, moves = 0, 0, self.moves
        for letter in word:
            following = moves[state].get(letter)
            if following is None:
                count += 1
                following = moves[0].get(letter, 0)
                if not following:
                    state = 0
                    continue
                if state == 0:
                    count -= 1
            state = following
        return count + (state != 0)


class PhraseCounter(dict):
    """Phrases a word needs in each language, packed into one integer per word."""

    def __init__(self, samples: Mapping[str, set[str]]):
        super().__init__()
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton(samples[name]) for name in self.languages]

    def __missing__(self, word: str) -> int:
        packed = 0
        for i, automaton in enumerate(self.automata):
            packed |= automaton.phrases(f" {word} ") << (i * _FIELD)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its fit: 1 less the phrases needed per letter."""
        words = _LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        packed = sum(map(self.__getitem__, words))
        counts = [packed >> (i * _FIELD) & ((1 << _FIELD) - 1) for i in range(len(self.languages))]
        fewest = min(counts)
        letters = sum(map(len, words))
        return self.languages[counts.index(fewest)], max(0.0, 1.0 - fewest / letters)


def labelled_sample(labelled: DataFrame, key: str, text: str, lang: str) -> dict[str, set[str]]:
    """Distinct words of a bounded sample of labelled texts, by language.

    Rows are picked by a hash of ``key``, about ``SAMPLE_TEXTS`` per language
    and never more than twice that many in all. Of texts longer than
    ``SAMPLE_TEXT_CHARS``, the start is used if their language has no others.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"),
        F.substring(text, 1, SAMPLE_TEXT_CHARS).alias("text"),
        F.col(lang).alias("lang"),
        (F.length(text) > SAMPLE_TEXT_CHARS).alias("long"),
    )
    sizes = known.groupBy("lang").agg(F.count_if(~F.col("long")).alias("short"), F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return {}
    counts = {row.lang: row.short or row.n for row in sizes}
    usable = known.where(~F.col("long") | F.col("lang").isin([row.lang for row in sizes if not row.short]))
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, SAMPLE_TEXTS / n)])
    picked = usable.where(place < share[F.col("lang")]).orderBy(place).limit(2 * SAMPLE_TEXTS * len(counts))
    words: dict[str, set[str]] = {name: set() for name in counts}
    for row in picked.collect():
        words[row.lang].update(f" {word} " for word in _LETTERS.findall(row.text.lower()))
    return {name: found for name, found in words.items() if found}


class LanguageModel:
    """Word samples of the known languages, shared with all tasks."""

    def __init__(self, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang"):
        samples = labelled_sample(labelled, key, text, lang)
        self.samples = labelled.sparkSession.sparkContext.broadcast(samples)
        self.model_id = hash(tuple((name, len(found), min(found), max(found)) for name, found in sorted(samples.items())))

    def counter(self) -> PhraseCounter:
        return held_model(("language", self.model_id), lambda: PhraseCounter(self.samples.value))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A null text, or one without letters, is ``und`` with score 0. Equal
    phrase counts go to the language first in the alphabet.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        counter = model.counter()
        found = [counter.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"],
        )

    return predict(text)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    found = df.withColumn("_language", identify(F.col(text), model))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")
