"""The operators applied to the ``documents`` table of a folder, one function per job.

Each takes ``(spark, tables_dir)`` and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from staffgrid.llm import (fingerprints, language, line_dedup, mixing, packing, quality, ranked_search, sharding,
                            similarity_join, substring_dedup, token_files, vector_search)
from staffgrid.llm.tokenization import tokenizer_path
from staffgrid.session import require_checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def training_rows(docs: DataFrame) -> DataFrame:
    """The three quarters of the labelled documents that language models may learn from."""
    return docs.where(~_held_out())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and score of every document; a quarter is held out of training to measure accuracy."""
    docs = documents(spark, tables_dir)
    found = language.identify_languages(docs.select("doc_id", "text"), language.labelled_samples(training_rows(docs)))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its spliced copy, with how near they and the next document are."""
    return fingerprints.fingerprint_with_next(documents(spark, tables_dir))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and describe each from what the files hold."""
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_path(TOKENIZER), END_ID)
    return token_files.token_file_digests(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece of a document."""
    return packing.piece_checksums(
        packing.pack_documents(documents(spark, tables_dir), tokenizer_path(TOKENIZER), END_ID))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base measures of every document and whether the quality rules keep it."""
    docs = documents(spark, tables_dir)
    return quality.judge_quality(docs, quality.language_references(docs))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to 40 shards in random order and say where each lies."""
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/shards/{uuid.uuid4().hex}"
    written = sharding.write_shards(documents(spark, tables_dir), path, shards=40)
    return sharding.shard_places(written, shards=40).withColumn("law", F.lit("key"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2 and 1 takes."""
    return mixing.taken_words(*mixing.mix_sources(documents(spark, tables_dir)))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat earlier ones, and how many lines that took."""
    return line_dedup.drop_repeated_lines(documents(spark, tables_dir)).select("doc_id", "dropped_lines", "text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are removed."""
    return substring_dedup.remove_repeated_passages(documents(spark, tables_dir)).drop("kept_text")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similarity_join.similar_documents(documents(spark, tables_dir))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best, to see what of the benchmark the corpus holds."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return ranked_search.best_documents(documents(spark, tables_dir), items, top=50)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, in steps of 1/64."""
    embeddings = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    vectors = embeddings.select("vec_id", vector_search.whole_components(F.col("embedding"), 64).alias("vector"))
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, top=20)
