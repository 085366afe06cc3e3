"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return only the ``documents`` columns. See each stage's operator for how nulls, duplicate
rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.mixing import apply_mix
from meterloom.llm.quality import score_quality
from meterloom.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_classifier,
    plan_standard_mix,
    pack_standard_sequences,
)
from meterloom.llm.secret_scan import fit_secret_model, label_findings, redact
from meterloom.llm.simhash import drop_near_duplicates
from meterloom.storage import materialize, spread

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. All are kept if there are no training labels."""
    docs = spread(docs.select(*COLUMNS))
    scored = score_quality(docs, train_quality_classifier(spark, docs, sf_dir))
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document per group. Empty texts form one group."""
    return drop_near_duplicates(
        spread(docs.select(*COLUMNS)), shingle_words=3, max_distance=2
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted rows only."""
    docs = spread(docs.select(*COLUMNS))
    redacted = redact(docs, fit_secret_model(label_findings(docs)))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into shuffled shards according to the source mix, dropping empty ones."""
    docs = docs.select(*COLUMNS)
    return apply_mix(plan_standard_mix(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row; ``example`` distinguishes repeats of the same document."""
    return pack_standard_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
