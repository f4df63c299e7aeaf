"""The corpus pipeline on a small folder of documents; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = (
    "river market window garden letter summer bridge teacher morning village music winter kitchen harbour paper forest doctor "
    "station silver evening island butter candle mountain pocket shoulder basket thunder lantern orchard"
).split()
ITEM = "which of the seven lamps in the old tower was lit first on the longest night of the year"
FOOTER = "Subscribe to our weekly newsletter and never miss a story again"


def sentences(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"the {rng.choice(WORDS)} of the {rng.choice(WORDS)} was {rng.choice(WORDS)} and" for _ in range(n))


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, f"{sentences(i)}\n{FOOTER}", "en", f"site{i}") for i in range(30)]
    rows += [(100, sentences(1) + f"\n{FOOTER}", "en", "copy"), (100, sentences(1) + f"\n{FOOTER}", "en", "copy")]
    rows += [(101, sentences(2).replace("river", "brook"), "en", "near"), (102, f"{sentences(50)} {ITEM} {sentences(51)}", "en", "leak")]
    rows += [(103, None, "en", None), (104, "", None, "a"), (105, "12 34 ?!", None, "b"), (None, sentences(77), None, None)]
    docs = [(i, text, lang, source, len(text or "")) for i, text, lang, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_clean_documents_stay_without_their_boilerplate(kept):
    found = {r.doc_id: r for r in kept}
    assert set(found) == {*range(30), None} and len(kept) == 31
    for i in range(30):
        assert found[i].text.strip() == sentences(i).strip() and found[i].n_chars == len(found[i].text)
    assert all(r.n_tokens > 0 and len(r.token_ids) == 4 * r.n_tokens for r in kept)


def test_stages_take_a_table_without_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_repeated_rows_are_compared_as_rows(spark):
    rows = [(1, sentences(1)), (1, sentences(1)), (None, sentences(2)), (None, sentences(2)), (2, sentences(3)), (3, sentences(3)), (4, None), (4, None)]
    found = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(((str(r.doc_id), r.text) for r in found.collect()), key=str) == sorted({(str(i), t) for i, t in rows if i != 3}, key=str)
    assert "Union" in found._jdf.queryExecution().executedPlan().toString()
