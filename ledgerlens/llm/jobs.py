"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``embeddings`` of a folder.

Each takes (spark, folder) and returns the operator's result with the digest
columns that make runs comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    budgets,
    collocations,
    identifiers,
    language,
    leaks,
    lines,
    neighbours,
    pages,
    passages,
    shards,
    similar,
    tokens,
    whitening,
)

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
COUNTING_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = pages.with_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out(key: F.Column) -> F.Column:
    """The quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; documents without an id are never learnt from."""
    docs = read_table(spark, folder, "documents")
    model = language.LanguageModel(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text read back from them."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    coded = tokens.tokenize(read_table(spark, folder, "documents").select("doc_id", "text"), tokens.Vocabulary(spark, path))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Every document in one of ``n_shards`` shards of equal row counts and equal source mixture."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    placed = shards.interleave(rows, F.col("source"), ["doc_id", "size", "text_crc32"], n_shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    return lines.remove_widespread_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and share of the match."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by format, and all spans."""
    found = identifiers.find_identifiers(read_table(spark, folder, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["rank"] < len(identifiers.KINDS))

    def count(rank: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id",
        *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(identifiers.KINDS)],
        F.sha2(identifiers.describe(base), 256).alias("base_sha256"),
        identifiers.describe(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar.link_similar(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by ``every``."""
    rows = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % every == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents hold."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, limit: int = 2048) -> DataFrame:
    """Length of every document in bytes and tokens, and how many of its characters fit into ``limit`` tokens."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], COUNTING_FILE)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.withColumn("found", budgets.measure(F.col("text"), budgets.CountingVocabulary(spark, path), limit))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "found.n_tokens",
        (F.col("found.n_tokens") > limit).alias("over_limit"),
        "found.fitting_chars",
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every vector, in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings").where(whitening.usable(F.col("embedding")))
    found = whitening.whiten(rows, "vec_id", whitening.fixed_point(F.col("embedding")))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
