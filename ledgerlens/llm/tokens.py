"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

A BPE encoding is fixed by its neighbouring token pairs: a token sequence is
the encoding of its bytes exactly when every adjacent pair, merged on its own,
stays those two tokens. That turns the merge list into a transducer over
bytes. A hypothesis says "these tokens are not emitted yet, and the bytes since
lead to this node of the vocabulary's prefix tree"; a state is the set of live
hypotheses. States and their transitions are built when first needed, and
tokens are emitted as soon as all hypotheses agree on them, which the length
of the longest token bounds. What follows an emitted token is encoded as if it
stood alone, so states never remember emitted tokens and stay few.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.workers import held_model

# Split pattern of the vocabulary: merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 200_000
MAX_CACHED_PIECES = 200_000
_START = -1
_NO_RANK = 1 << 40
_MARKS = frozenset(".,;:!?")  # never part of the piece of the word before


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (one base64 token and its id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def merge_bytes(ranks: dict[bytes, int], piece: bytes, below: int = _NO_RANK) -> list[int]:
    """Plain BPE: merge the neighbouring pair of lowest rank until none under ``below`` is left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], _NO_RANK), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return b"".join(i.to_bytes(4, "little") for i in ids)


class BpeTransducer:
    """Deterministic transducer from the bytes of one piece to its token ids."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.max_states = max_states
        self.children: dict[int, int] = {}
        self.token_at = [_START]
        self.inner = {0}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                key = node << 8 | byte
                node = self.children.get(key, 0)
                if not node:
                    node = self.children[key] = len(self.token_at)
                    self.token_at.append(_START)
            self.token_at[node] = rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.ids = {(((), 0),): 0}
        self.states = [(((), 0),)]
        self.endings = [b""]
        self.moves: dict[int, tuple[int, bytes]] = {}

    def _split(self, token: int) -> list[int]:
        """The two tokens whose merge makes ``token``; a token that no merge makes stays whole."""
        if token not in self.halves:
            self.halves[token] = merge_bytes(self.ranks, self.tokens[token], below=token)
        return self.halves[token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether neighbours ``left`` and ``right`` stay two tokens.

        Undo the merges of both, latest first. The parts that meet at the
        border at any time must not merge before the merge undone last.
        """
        before = _NO_RANK
        while self.ranks.get(self.tokens[left] + self.tokens[right], _NO_RANK) >= before:
            latest = max(left, right)
            if len(self.tokens[latest]) == 1:
                return True
            if left > right:
                before, left = left, self._split(left)[-1]
            else:  # of equal merges the left one comes first, so the border wins a tie
                before, right = right + 1, self._split(right)[0]
        return False

    def _fits(self, last: int, token: int) -> bool:
        """Whether ``token`` may follow ``last`` (or start a piece)."""
        if last == _START:
            return len(self.tokens[token]) == 1 or len(self._split(token)) == 2
        known = self.pairs.get((last, token))
        if known is None:
            if len(self.pairs) > self.max_states:
                self.pairs.clear()
            known = self.pairs[last, token] = self._fits(_START, token) and self._apart(last, token)
        return known

    def _move(self, state: int, byte: int) -> tuple[int, bytes]:
        """Build the transition from ``state`` on ``byte``: next state and emitted tokens."""
        live = []
        ended = None
        for pending, node in self.states[state]:
            node = self.children.get(node << 8 | byte, 0)
            if node:
                if node in self.inner:
                    live.append((pending, node))
                token = self.token_at[node]
                if token != _START and ended is None and self._fits(pending[-1] if pending else _START, token):
                    ended = ((*pending, token), 0)
        if ended is not None:
            live.append(ended)
        agreed = 0
        shortest = min(len(pending) for pending, _ in live)
        while agreed < shortest and len({pending[agreed] for pending, _ in live}) == 1:
            agreed += 1
        emitted = live[0][0][:agreed]
        key = tuple((pending[agreed:], node) for pending, node in live)
        target = self.ids.get(key)
        if target is None:
            target = self.ids[key] = len(self.states)
            self.states.append(key)
            self.endings.append(b"".join(map(_packed, (pending for pending, node in key if node == 0))))
        move = self.moves[state << 8 | byte] = (target, _packed(emitted))
        return move

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed token ids of one piece."""
        if piece in self.ranks:
            return _packed([self.ranks[piece]])
        if len(self.states) > self.max_states:
            self._forget()
        out = b""
        state, moves = 0, self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                out += move[1]
        return out + self.endings[state]


class PieceCache(dict):
    """Packed ids (little-endian unsigned 32-bit) of frequent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = BpeTransducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode_piece(piece.encode())
        if len(piece) <= 64:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder(dict):
    """Packed token ids of whole texts.

    A space before other text always starts a new piece, so a text is looked
    up word by word: the dictionary maps a word to the ids of a space and that
    word. Texts with wider gaps are split by the pattern as a whole.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.pieces = PieceCache(ranks)
        self.split = regex.compile(pattern).findall
        self.wide_gap = re.compile(r" (?:\s|\Z)").search

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            ids = self.pieces.transducer.encode_piece(f" {word}".encode())
            if len(word) <= 64:
                self[word] = ids
            return ids
        if word[:-1].isalpha() and word[-1] in _MARKS:
            return self[word[:-1]] + self.pieces[word[-1]]
        return self._whole(" " + word)

    def encode(self, text: str) -> bytes:
        if self.wide_gap(text):
            return self._whole(text)
        first, *words = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, words))


class StreamDecoder:
    """Text of a token stream, as far as complete characters have arrived.

    An incremental UTF-8 state machine keeps the bytes of an unfinished
    character between calls. Bytes that can't be UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.token = tokens.__getitem__
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.machine.decode(b"".join(map(self.token, ids)))

    def finish(self) -> str:
        return self.machine.decode(b"", final=True)

    def decode(self, ids: np.ndarray, block: int = 65_536) -> Iterator[str]:
        for start in range(0, len(ids), block):
            yield self.feed(ids[start : start + block].tolist())
        yield self.finish()


class Vocabulary:
    """A rank table that tasks share: broadcast once, compiled once per worker.

    A vocabulary is a fixed file of about a megabyte on the driver's machine.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ranks = spark.sparkContext.broadcast(read_ranks(path))
        self.path = path

    def encoder(self) -> TextEncoder:
        return held_model(("tokens", self.path), lambda: TextEncoder(self.ranks.value))


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of ``text`` as packed little-endian unsigned 32-bit integers.

    Null and empty texts give an empty value. Special-token strings are
    ordinary text.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder()
        return pa.array((encoder.encode(t.as_py()) for t in texts), pa.binary(), size=len(texts))

    return encode(F.coalesce(text, F.lit("")))


def decode_tokens(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of packed token ids as written by ``encode_text``; null stays null."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tokens = {rank: token for token, rank in vocabulary.ranks.value.items()}
        return pa.array(
            (
                None if not p.is_valid else "".join(StreamDecoder(tokens).decode(np.frombuffer(p.as_py(), dtype="<u4")))
                for p in packed
            ),
            pa.string(),
            size=len(packed),
        )

    return decode(ids)


def tokenize(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` (packed), ``n_tokens`` and ``decoded`` (the text read back).

    Columns of these names are replaced; all others stay. One function makes
    both, declared non-deterministic so that no later filter repeats it.
    """

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def code(texts: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder()
        tokens = encoder.pieces.transducer.tokens
        ids = pa.array((encoder.encode(t.as_py()) for t in texts), pa.binary(), size=len(texts))
        decoded = ("".join(StreamDecoder(tokens).decode(np.frombuffer(i.as_py(), dtype="<u4"))) for i in ids)
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string(), size=len(ids))], names=["ids", "decoded"])

    coded = df.withColumn("_coded", code.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))
    return coded.withColumns(
        {
            "token_ids": F.col("_coded.ids"),
            "n_tokens": (F.octet_length("_coded.ids") / 4).cast("long"),
            "decoded": F.col("_coded.decoded"),
        }
    ).drop("_coded")
