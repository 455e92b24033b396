"""Prepare a training corpus from a documents table, stage by stage.

Language identification, line deduplication, near-duplicate removal, mixing of sources and packing into training
sequences. Every stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage before it kept;
all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from staffgrid.llm import language, line_dedup, mixing, packing, similarity_join
from staffgrid.llm.queries import END_ID, TOKENIZER, documents
from staffgrid.llm.tokenization import tokenizer_path
from staffgrid.session import reliable_checkpoint


def _like(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with the columns of ``docs`` and ``n_chars`` brought in line with the text."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def label_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without letters, and NULL texts, go."""
    found = language.identify_languages(docs, language.labelled_samples(docs))
    return _like(docs, found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that repeat earlier documents; a document goes if no word of it is left."""
    found = line_dedup.drop_repeated_lines(docs)
    return _like(docs, found.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group of near-duplicates. Rows without a ``doc_id``
    stay."""
    groups = similarity_join.similar_documents(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words from every source up to its target weight; a row is a stretch of a document."""
    _, pieces = mixing.mix_sources(docs)
    return _like(docs, mixing.mixed_texts(docs, pieces))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 4096 tokens; a row is a piece of a sequence with its ids."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("language ID", label_languages),
    ("line dedup", drop_repeated_lines),
    ("similarity join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, with each stage's rows written before the next reads them."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
