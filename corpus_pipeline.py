"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents that go on, in the columns of ``documents``; the
last returns where each document's tokens lie.  ``run`` applies them, with
every step's result written to the shared folder and read again, so that a
lost executor never sends the work back by more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telerelay.llm.exact_dedup import NO_ID, exact_duplicate_groups
from telerelay.llm.packing import pack_sequences
from telerelay.llm.quality import quality_scorer
from telerelay.llm.queries import LEAST_QUALITY, SEQUENCE_TOKENS, fit_quality, read_table
from telerelay.llm.secret_scan import redact, scan_secrets
from telerelay.llm.simhash import near_duplicate_groups
from telerelay.llm.storage import write_shared
from telerelay.llm.token_pieces import token_pieces
from telerelay.llm.tokenize import tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_scorer(spark, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(score("text") >= LEAST_QUALITY)


def one_row_each(docs: DataFrame, staying: DataFrame, group: str) -> DataFrame:
    """One row of ``docs`` for each ``group`` of ``staying``, whose rows in a group have the same ``doc_id``.

    Rows are found by id and text, as an id may occur with several texts, and
    a row that is there several times stays once.
    """
    known_id = F.coalesce("doc_id", F.lit(NO_ID))
    chosen = staying.groupBy(group, known_id.alias("_id")).agg(F.min("text_hash").alias("_text")).select("_id", "_text")
    rows = docs.withColumns({"_id": known_id, "_text": F.xxhash64("text")}).dropDuplicates(["_id", "_text"])
    return rows.join(chosen, ["_id", "_text"], "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return one_row_each(docs, exact_duplicate_groups(docs).where("kept"), "text_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, shingle=3, radius=3)
    return one_row_each(docs, groups.where("doc_id <=> component_id"), "component")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    found = scan_secrets(docs, into="_secrets")
    clean = found.withColumn("text", redact(F.col("text"), F.col("_secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return pack_sequences(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, 0), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_shared(stage(spark, docs, tables_dir), f"stage_{i}")
    return docs
