"""Collocations: phrases whose words occur together far more often than apart.

The texts of a language form a weighted de Bruijn graph. Its nodes are word
pairs, its edges word triples, and only the edges are counted in the texts.
How often a pair occurs is the flow out of its node, and how often a word
occurs is the flow out of its pairs, with corrections for pieces of text that
end there. Chains of edges that all texts run through whole are compacted to
one path: the fixed phrase that a triple belongs to.

The edges out of a node are summed in one task, so that only words are left to
sum in a second step. Nodes that hold a large part of all texts are spread over
all tasks by the edge instead, and summed in the second step too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import mix
from ledgerlens.session import checkpointed

MIN_COUNT = 10
# A phrase goes if a longer one holds at least this percentage of its occurrences.
MAX_INSIDE = 50
SCORE_UNIT = 1_000_000
NO_LANGUAGE = "und"
WORD = r"[^ .,;:!?\x09-\x0D]+"

_BLOCK_BYTES = 1 << 20
_WORDS_AT_ONCE = 1 << 19
_BUCKET_BYTES = 1 << 22
# Word pairs with more than one in this many words are hot; there can't be more of them.
_HOT_SHARE = 1000
_MARK_BITS = 1 << 26
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


class _Block:
    """The words of some texts: ids that differ by language, and whether the next word is in the same piece."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        self.data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        gap = np.concatenate([[True], _GAPS[self.data], [True]])
        self.starts = np.flatnonzero(gap[:-2] & ~gap[1:-1])
        self.ends = np.flatnonzero(gap[2:] & ~gap[1:-1]) + 1
        lengths = self.ends - self.starts
        firsts = np.cumsum(lengths) - lengths
        powers = np.full(lengths.max(initial=1), _ODD)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        places = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        values = _CODES[self.data[~gap[1:-1]]] * powers[places]
        sums = np.add.reduceat(values, firsts) if len(firsts) else values
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
        self.row = np.searchsorted(np.cumsum(sizes), self.starts, side="right")
        salts = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
        salt = np.array([salts[name] for name in languages], dtype=np.uint64)
        self.languages = salt[self.row]
        self.ids = np.maximum(mix(mix(sums) ^ self.languages), np.uint64(1))
        piece = np.cumsum(_BREAKS[self.data])[self.starts]
        self.goes_on = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.empty(0, dtype=bool)

    def edges(self) -> np.ndarray:
        """Rows of three word ids, a count and the language, one column per word; 0 stands for the end of a piece."""
        words = np.zeros((5, len(self.ids)), dtype=np.uint64)
        words[0] = self.ids
        words[1, :-1] = np.where(self.goes_on[:-1], self.ids[1:], 0)
        words[2, :-2] = np.where(self.goes_on[:-2] & self.goes_on[1:-1], self.ids[2:], 0)
        words[3] = 1
        words[4] = self.languages
        return words


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], _Block]]:
    """Texts and languages (columns 1 and 0) in blocks of bounded size; a longer text is a block of its own."""
    texts: list[bytes] = []
    languages: list[str] = []
    size = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            if texts and size + len(text) > _BLOCK_BYTES:
                yield languages, _Block(texts, languages)
                texts, languages, size = [], [], 0
            texts.append(text)
            languages.append(language)
            size += len(text)
    if texts:
        yield languages, _Block(texts, languages)


def _keys(entries: np.ndarray, words: int = 3) -> np.ndarray:
    total = np.zeros(entries.shape[1], dtype=np.uint64)
    for word in entries[:words]:
        total = mix(total * _ODD + word)
    return total


def _summed(entries: np.ndarray) -> np.ndarray:
    """``entries`` with one column per distinct triple."""
    keys = _keys(entries)
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    found = entries[:, order[firsts]]
    if len(firsts):
        found[3] = np.add.reduceat(entries[3, order], firsts)
    return found


def _is_hot(entries: np.ndarray, hot: np.ndarray) -> np.ndarray:
    return np.isin(_keys(entries, 2), hot)


def _packed(entries: np.ndarray, keys: np.ndarray, n_buckets: int, settled: bool) -> pa.RecordBatch:
    """``entries`` as one row per bucket, which ``keys`` pick; neighbours are alike, so they compress well."""
    buckets = (keys % np.uint64(n_buckets)).astype(np.int32)
    order = np.lexsort((entries[1], entries[0], buckets))
    names, firsts = np.unique(buckets[order], return_index=True)
    parts = np.split(entries[:, order], firsts[1:], axis=1) if len(names) else []
    return pa.record_batch(
        {"bucket": pa.array(names, pa.int32()), "settled": pa.array([settled] * len(names), pa.bool_()), "entries": pa.array([p.tobytes() for p in parts], pa.binary())}
    )


def _unpacked(group: pa.Table, settled: bool) -> np.ndarray:
    parts = [e for e, s in zip(group["entries"].to_pylist(), group["settled"].to_pylist()) if s == settled]
    return np.concatenate([np.empty((5, 0), dtype=np.uint64), *[np.frombuffer(p, dtype=np.uint64).reshape(5, -1) for p in parts]], axis=1)


def _shortened(entries: np.ndarray, words: int) -> np.ndarray:
    """The flow of ``entries`` into their first ``words`` words."""
    shorter = entries.copy()
    shorter[words:3] = 0
    return _summed(shorter)


def _hot_pairs(texts: DataFrame) -> np.ndarray:
    """Keys of the pairs that hold over one in a thousand words of the first block of every task.

    They only decide where sums are made, never what is counted.
    """

    def first_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            nodes = _shortened(block.edges(), 2)
            nodes = nodes[:, nodes[3] * _HOT_SHARE > len(block.ids)]
            keys = np.append(_keys(nodes, 2), np.uint64(0))  # key 0 holds all words
            yield pa.record_batch({"pair": pa.array(keys.view(np.int64)), "n": pa.array([*nodes[3].tolist(), len(block.ids)], pa.int64())})
            return

    found = texts.mapInArrow(first_block, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col("pair") == 0, F.col("n"))).over(Window.partitionBy())
    hot = found.withColumn("total", total).where((F.col("pair") != 0) & (F.col("n") * _HOT_SHARE > F.col("total")))
    return np.array([row.pair for row in hot.select("pair").collect()], dtype=np.int64).view(np.uint64)


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Words, pairs and triples with at least ``min_count`` occurrences: ids ``a``, ``b``, ``c``, count ``n`` and ``lang``, a hash.

    ``texts`` has the columns ``lang`` and ``text`` without nulls. ``b`` and
    ``c`` are 0 in shorter phrases.
    """
    texts = texts.select("lang", "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_buckets = size // _BUCKET_BYTES + 1
    hot = _hot_pairs(texts)

    def packed_edges(found: list[np.ndarray]) -> pa.RecordBatch:
        edges = _summed(np.concatenate(found, axis=1))
        return _packed(edges, np.where(_is_hot(edges, hot), _keys(edges), _keys(edges, 2)), n_buckets, False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for _, block in _blocks(batches):
            found.append(block.edges())
            if sum(edges.shape[1] for edges in found) >= _WORDS_AT_ONCE:
                yield packed_edges(found)
                found = []
        if found:
            yield packed_edges(found)

    def frequent(sums: np.ndarray, words: int) -> np.ndarray:
        return sums[:, (sums[words - 1] != 0) & (sums[3] >= min_count)]

    def sum_edges(group: pa.Table) -> pa.Table:
        edges = _summed(_unpacked(group, False))
        nodes = _shortened(edges, 2)
        spread = _is_hot(nodes, hot)
        settled = np.concatenate([frequent(edges, 3), frequent(nodes[:, ~spread], 2)], axis=1)
        flow = np.concatenate([_shortened(nodes[:, ~spread], 1), nodes[:, spread]], axis=1)
        return pa.Table.from_batches([_packed(part, _keys(part, 1), n_buckets, done) for part, done in ((settled, True), (flow, False))])

    def sum_words(group: pa.Table) -> pa.Table:
        flow = _summed(_unpacked(group, False))
        found = np.concatenate([_unpacked(group, True), frequent(flow, 2), frequent(_shortened(flow, 1), 1)], axis=1)
        return pa.table(dict(zip(("a", "b", "c", "n", "lang"), found.view(np.int64))))

    entries = "bucket int, settled boolean, entries binary"
    nodes = texts.mapInArrow(count, entries).groupBy("bucket").applyInArrow(sum_edges, entries)
    return nodes.groupBy("bucket").applyInArrow(sum_words, "a long, b long, c long, n long, lang long")


def compact_paths(counts: DataFrame) -> DataFrame:
    """Triples ``a``, ``b``, ``c`` with ``path_words``, the length of the fixed phrase they belong to.

    Two triples join where the pair between them never occurs outside both.
    Every round doubles the reach of each triple along its path.
    """
    edges = counts.where("c <> 0")
    nodes = counts.where("b <> 0 AND c = 0").select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("flow"))
    into = edges.join(nodes, ["b", "c"]).where("n = flow").select("a", "b", "c", "n")
    onward = edges.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("c").alias("d"), "n")
    after = F.struct(F.col("b").alias("a"), F.col("c").alias("b"), F.col("d").alias("c"))
    links = into.join(onward, ["b", "c", "n"]).select(F.struct("a", "b", "c").alias("edge"), after.alias("end"))
    ahead = checkpointed(links.select("edge", "end", F.lit(1).cast("long").alias("steps"), F.lit(True).alias("open")))
    while not ahead.where("open").isEmpty():
        beyond = ahead.select(F.col("edge").alias("end"), F.col("end").alias("far"), F.col("steps").alias("more"), F.col("open").alias("far_open"))
        moved = ahead.where("open").join(beyond, "end", "left")
        moved = moved.select(
            "edge", F.coalesce("far", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.coalesce("far_open", F.lit(False)).alias("open")
        )
        ahead = checkpointed(moved.unionByName(ahead.where("NOT open")))
    lengths = ahead.groupBy("end").agg(F.max("steps").alias("steps"))
    inner = ahead.join(lengths.withColumnRenamed("steps", "whole"), "end").select("edge", F.col("whole").alias("steps"))
    return inner.unionByName(lengths.select(F.col("end").alias("edge"), "steps")).select(
        F.col("edge.a").alias("a"), F.col("edge.b").alias("b"), F.col("edge.c").alias("c"), (F.col("steps") + 3).alias("path_words")
    )


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit array of fixed size (8 MB) that has the bit of every id in ``ids`` set."""
    place = F.pmod(F.col("id"), F.lit(_MARK_BITS))
    bits = F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(id, {_MARK_BITS}) % 64 AS INT))"))
    found = ids.groupBy(F.floor(place / 64).alias("at")).agg(bits.alias("bits")).toArrow()
    marks = np.zeros(_MARK_BITS // 64, dtype=np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def _spelled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``word`` (lower-cased) and ``lang`` of the word ids ``id`` in ``wanted``.

    Tasks leave out most other words by a bit array, and words that they have
    sent before, so that little is shuffled; the join then decides.
    """
    marks = texts.sparkSession.sparkContext.broadcast(_marks(wanted))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.empty(0, dtype=np.uint64)
        for languages, block in _blocks(batches):
            ids, at = np.unique(block.ids, return_index=True)
            place = ids % np.uint64(_MARK_BITS)
            new = (marks.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool) & ~np.isin(ids, sent)
            ids, at = ids[new], at[new]
            sent = np.concatenate([sent, ids]) if len(sent) < _WORDS_AT_ONCE else ids
            data = block.data.tobytes()
            words = [data[start:end].lower() for start, end in zip(block.starts[at].tolist(), block.ends[at].tolist())]
            rows = block.row[at].tolist()
            yield pa.record_batch(
                {
                    "id": pa.array(ids.view(np.int64)),
                    "lang": pa.array([languages[row] for row in rows], pa.string()),
                    "word": pa.array(words, pa.binary()).cast(pa.string()),
                }
            )

    found = texts.select("lang", "text").mapInArrow(spell, "id long, lang string, word string")
    return found.dropDuplicates(["id"]).join(wanted, "id", "left_semi")


def _score(left: Column, right: Column) -> Column:
    """The squared share of a phrase in its two parts, in whole units and without rounding on the way."""

    def exact(value: Column) -> Column:
        return value.cast("decimal(15,0)")

    above = F.lit(SCORE_UNIT).cast("decimal(7,0)") * exact(F.col("n")) * exact(F.col("n"))
    return F.call_function("div", above, exact(left) * exact(right))


def _leading(phrases: DataFrame, top: int) -> DataFrame:
    """The phrases that can be among the first ``top`` of their language, whatever their spelling: ties stay."""
    sizes = phrases.groupBy("lang", "score", "n").agg(F.count(F.lit(1)).alias("size"))
    better = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    kept = sizes.withColumn("before", F.coalesce(F.sum("size").over(better), F.lit(0))).where(F.col("before") < top)
    return phrases.join(kept, ["lang", "score", "n"], "left_semi")


def collocations(
    df: DataFrame, text: str = "text", language: str = "lang", top: int = 2000, min_count: int = MIN_COUNT
) -> DataFrame:
    """The ``top`` phrases of 2 or 3 words per language.

    Returns lang, rank, phrase, a (occurrences), l and r (occurrences of the
    two parts at the weakest cut), n (words of the language), score and
    path_words (length of the fixed phrase around it). A-Z are lower-cased;
    phrases never cross ``.,;:!?`` or line ends. Phrases that mostly occur
    inside a longer one are left out. Rows without a language count as
    ``und``; null and empty texts hold no words. Ties in score go to the more
    frequent phrase, then to the smaller one in byte order.
    """
    texts = df.select(
        F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    counts = checkpointed(phrase_counts(texts, min_count))
    words = counts.where("b = 0").select("a", "n")
    pairs = counts.where("b <> 0 AND c = 0").select("a", "b", "n", "lang")
    triples = counts.where("c <> 0")

    def count_of(table: DataFrame, name: str, *columns: str) -> DataFrame:
        renamed = [F.col(old).alias(new) for old, new in zip("ab", columns)]
        return table.select(*renamed, F.col("n").alias(name))

    longest = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    own_pairs = (
        pairs.join(longest, ["a", "b"], "left")
        .where(F.coalesce(F.col("longer") * 100 < F.col("n") * MAX_INSIDE, F.lit(True)))
        .join(count_of(words, "l", "a"), "a")
        .join(count_of(words, "r", "b"), "b")
        .select("lang", "a", "b", F.lit(0).cast("long").alias("c"), "n", "l", "r", _score(F.col("l"), F.col("r")).alias("score"))
    )
    cuts = (
        triples.join(count_of(words, "l1", "a"), "a")
        .join(count_of(pairs, "r1", "b", "c"), ["b", "c"])
        .join(count_of(pairs, "l2", "a", "b"), ["a", "b"])
        .join(count_of(words, "r2", "c"), "c")
        .withColumns({"s1": _score(F.col("l1"), F.col("r1")), "s2": _score(F.col("l2"), F.col("r2"))})
    )
    first = F.col("s1") <= F.col("s2")
    own_triples = cuts.select(
        "lang", "a", "b", "c", "n", F.when(first, F.col("l1")).otherwise(F.col("l2")).alias("l"),
        F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"),
    )
    phrases = checkpointed(_leading(checkpointed(own_pairs.unionByName(own_triples)), top))

    ids = checkpointed(phrases.select(F.explode(F.array("a", "b", "c")).alias("id")).distinct())
    spelled = checkpointed(_spelled(texts, ids))
    for column in "abc":
        named = spelled.select(F.col("id").alias(column), F.col("word").alias(f"word_{column}"), F.col("lang").alias(f"lang_{column}"))
        phrases = phrases.join(named, column, "left")
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD)).cast("long")).alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        phrases.join(compact_paths(counts), ["a", "b", "c"], "left")
        .select(
            F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), "l", "r", "score",
            F.coalesce("path_words", F.when(F.col("c") == 0, 2).otherwise(3)).alias("path_words"),
        )
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score", F.col("path_words").cast("long").alias("path_words")
    )
