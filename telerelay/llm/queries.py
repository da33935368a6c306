"""Ready-to-run jobs over a folder of tables (``documents``, ``embeddings``, ``labels``, ``pages``).

Each takes ``(spark, tables_dir)`` and applies one operator, with production
parameters, to every row and whole text of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telerelay.llm.embedding_dedup import near_duplicate_vectors
from telerelay.llm.exact_dedup import exact_duplicate_groups
from telerelay.llm.labelled import labelled_sample
from telerelay.llm.license_scan import scan_licenses
from telerelay.llm.packing import pack_sequences
from telerelay.llm.passage_dedup import remove_repeated_passages
from telerelay.llm.quality import QualityModel, quality_scorer, train_quality
from telerelay.llm.secret_scan import scan_secrets
from telerelay.llm.simhash import near_duplicate_groups
from telerelay.llm.token_pieces import token_pieces
from telerelay.llm.tokenize import token_round_trip, tokenizer_path
from telerelay.llm.toxicity import toxicity_scorer, train_toxicity
from telerelay.llm.url_filter import UrlRule, judge_urls

SEQUENCE_TOKENS = 2048
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.7
URL_RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests.

    Shows that encoding is reproducible (``ids_sha256``) and loses nothing
    (``decoded_sha256`` is that of the text).
    """
    code = token_round_trip(spark, tokenizer_path("byte_bpe_50k.json"))
    coded = read_table(spark, tables_dir, "documents").select("doc_id", code("text").alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_sequences(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, 0), SEQUENCE_TOKENS)


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicate_groups(read_table(spark, tables_dir, "documents")).drop("text_hash")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document states, and license sentences that make up no known license."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses.*")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of credentials in every document, with a count per known form."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def held_out(fold: int, folds: int) -> Column:
    """Whether a document's labels are kept from training, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality classifier, from at most 6000 labelled texts outside the held-out fold."""
    usable = ~held_out(0, 5)
    share = labels.where(usable).agg(F.avg("quality")).first()[0]
    return train_quality(*labelled_sample(docs, labels, "quality", usable, 3000, 3000), 0.5 if share is None else share)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; 0.3 and more is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality_scorer(spark, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    scores = docs.select("doc_id", held_out(0, 5).alias("held_out"), score("text").alias("score"))
    return scores.select("*", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from at most 4000 labelled texts; 0.7 and more is toxic."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_toxicity(*labelled_sample(docs, labels, "toxic", ~held_out(1, 3), 2600, 1400))
    score = toxicity_scorer(spark, model)
    scores = docs.select("doc_id", held_out(1, 3).alias("held_out"), score("text").alias("score"))
    return scores.select("*", (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))


def find_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of the same label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.93)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every crawled page may be used, by rules that also hold for its aliases."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
