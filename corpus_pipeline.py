"""A training corpus from raw documents, in five stages.

Texts in no known language go, lines that many sites repeat are cut, one
document of each near-duplicate group stays, documents that hold a benchmark
item go, and the rest is tokenized. Every stage is written to the shared
checkpoint folder and read again, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, language, leaks, lines, similar, tokens
from ledgerlens.session import checkpoint_dir, checkpointed

# Texts that need more phrases than this per letter resemble no known language.
MIN_LANGUAGE_FIT = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters whose text resembles one of the labelled languages; null and empty texts go."""
    model = language.LanguageModel(docs.where(F.col("doc_id").isNotNull() & ~jobs.held_out(F.col("doc_id"))))
    found = docs.withColumn("_found", language.identify(F.col("text"), model))
    known = (F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= MIN_LANGUAGE_FIT)
    return found.where(known).drop("_found")


def cut_widespread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sources repeat; ``n_chars`` follows the text."""
    shorter = lines.remove_widespread_lines(docs).drop("lines_removed")
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def _identity() -> Column:
    """What tells rows apart: ids may be missing or repeated with other texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; a repeated row stays once."""
    named = docs.withColumn("_row", _identity())
    groups = checkpointed(similar.link_similar(named, key="_row").select("_row", (F.col("_row") != F.col("component_id")).alias("copy")))
    # Most documents stay as they are: only repeated rows that stay are shuffled with their texts.
    marked = groups.groupBy("_row").agg(F.bool_or("copy").alias("_copy"), F.count(F.lit(1)).alias("_times")).where("_copy OR _times > 1")
    marked = checkpointed(marked.select("_row", "_copy"))
    if marked.count() <= similar.BROADCAST_ROWS:
        marked = F.broadcast(marked)
    found = named.join(marked, "_row", "left")
    repeated = found.where(~F.col("_copy")).dropDuplicates(["_row"])
    return found.where(F.col("_copy").isNull()).union(repeated).drop("_row", "_copy")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    named = docs.withColumn("_row", _identity())
    found = leaks.find_leaks(named, jobs.read_table(spark, folder, "benchmark"), key="_row")
    return named.join(found.select("_row").distinct(), "_row", "left_anti").drop("_row")


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose tokens decode to their text, with ``token_ids`` and ``n_tokens``."""
    vocabulary = tokens.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    coded = tokens.tokenize(docs, vocabulary)
    return coded.where(F.col("decoded") == F.col("text")).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_widespread_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.read_table(spark, folder, "documents")
    place = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
