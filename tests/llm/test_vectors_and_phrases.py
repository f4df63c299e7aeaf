"""Whitening, collocations and token counts against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from ledgerlens.llm import budgets, collocations, jobs, whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "other") for i, v in rows], "vec_id long, embedding array<float>, x string")


def whitened(df, **options):
    usable = df.where(whitening.usable(F.col("embedding")))
    return whitening.whiten(usable, "vec_id", whitening.fixed_point(F.col("embedding")), **options).toPandas()


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_numpy(spark, by_copies):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(1000 + i, base[0].tolist()) for i in range(300)]
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6)]
    found = whitened(vectors(spark, rows + odd), by_copies=by_copies)
    x = np.floor(256 * np.array([v for _, v in rows], dtype=np.float64)).astype(np.int64)
    fit = x if by_copies else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows) and (found.n == len(fit)).all()
    for component, part in found.groupby("component"):
        part = part.set_index("vec_id").loc[[i for i, _ in rows]]
        expected = (x - fit.mean(0)) @ axes[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs(part.whitened), np.abs(expected), atol=1e-9)
        assert np.isclose(part.explained.iloc[0], values[-component] / values.sum())
        assert [int(d) for d in part.deviation] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
    assert found.identity_error.max() < 1e-9


def test_whitening_of_odd_tables(spark):
    assert len(whitened(vectors(spark, []))) == 0
    same = whitened(vectors(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0])]))
    assert sorted(same.component) == [1, 1, 2, 2] and (same.whitened == 0).all() and (same.identity_error == 0).all()


def plain_collocations(rows, top=2000, least=10):
    """Every count taken from the texts, word by word."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = {}
    for lang, count in counts.items():
        found = []
        longer = defaultdict(int)
        for phrase, a in count.items():
            if len(phrase) == 3 and a >= least:
                longer[phrase[:2]] = max(longer[phrase[:2]], a)
                longer[phrase[1:]] = max(longer[phrase[1:]], a)
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= least and (phrase not in longer or 100 * longer[phrase] < 50 * a):
                cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return result


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(5)
    words = ["Tea", "milk", "café", "the", "of", "a", "ha", "naïve", "b\x1cc", "x" * 300]
    rows = []
    for i in range(600):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "\r"]) for _ in range(rng.randrange(30)))
        rows.append((rng.choice(["en", "fr", None, "und"]), text + rng.choice(["", "All rights reserved by the owners of Tea"])))
    rows += [("en", None), ("en", ""), ("de", "allein"), ("fr", "ha " * 3000), (None, ".,;")]
    df = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, a int").repartition(5)
    for top in (2000, 7):
        found = collocations.collocations(df, top=top).collect()
        assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == plain_collocations(rows, top)
    assert collocations.collocations(df.where("false")).count() == 0


def test_fixed_phrases_are_one_path(spark):
    line = "one two three four five six seven eight nine"
    rows = [("en", f"{line} {i % 2}") for i in range(40)] + [("en", "three new words")] * 10
    found = {r.phrase: r.path_words for r in collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert found["four five six"] == found["seven eight nine"] == 9 and found["eight nine 0"] == 3


@pytest.fixture(scope="module")
def counting_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.COUNTING_FILE)


TEXTS = [
    "", " ", "Don't we'll 'r !'s 'relax", "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> !<|endof", "éä İΣ ΑΣ", "中文" * 40,
    "ก็ที่นี่ éé 각", "\x1c x　y\x85z", "👨‍👩‍👧 ok\r\nx\ty", "a" * 3000, "tokenization of 12345 words\n\n, and more...", None,
]


def test_token_counts_equal_the_library(spark, counting_file):
    library = tokenizers.Tokenizer.from_file(counting_file)
    vocabulary = budgets.CountingVocabulary(spark, counting_file)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = df.select("text", budgets.measure(F.col("text"), vocabulary, 6).alias("m"), budgets.prefix_counts(F.col("text"), vocabulary).alias("p"))
    for row in found.collect():
        text = row.text or ""

        def count(part):
            return len(library.encode(part, add_special_tokens=False).ids)

        assert row.m.n_tokens == count(text) and len(row.p) == len(text)
        assert row.m.fitting_chars == max((n for n, tokens in enumerate(row.p, 1) if tokens <= 6), default=0)
        if text.isascii():
            assert row.p[:200] == [count(text[:n]) for n in range(1, min(len(text), 200) + 1)]
