"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.class_lm import fit_class_model, score_texts
from meterloom.llm.exact_search import exact_top_k
from meterloom.llm.graph_search import build_index, search_index
from meterloom.llm.mixing import MixPlan, cyclic_weights, mix_report, plan_mix
from meterloom.llm.packing import SequenceLimits, pack_examples
from meterloom.llm.quality import QualityModel, fit_quality_model, score_quality
from meterloom.llm.simhash import near_duplicate_classes
from meterloom.llm.suffix_dedup import remove_repeats
from meterloom.llm.url_filter import apply_url_rules
from meterloom.storage import spread

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the holdout fold, one of ``num_folds`` folds."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return F.coalesce(fold == 0, F.lit(False))


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier for ``docs`` on an 80% split of the labels in ``data_dir``."""
    return fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the words, with cyclic source weights 5, 2, 1 and at most 2 epochs."""
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), share=1.5, max_repeats=2)


def pack_standard_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, returning chunks with token ids and checksums."""
    tokenizer = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_examples(
        docs, tokenizer, END_ID, SequenceLimits(tokens=4096), by_word=True
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "example",
        "ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and the rule that allows or blocks it."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1).select(F.inline(rows)).toDF("host", "path", "verdict")
    )
    return apply_url_rules(_read_table(spark, data_dir, "pages"), rules)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th vector by quantised inner product."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256.0
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_standard_sequences(_read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under a class bigram model trained on a 90% split."""
    docs = _read_texts(spark, data_dir)
    model = fit_class_model(docs.filter(~_is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    docs = _read_texts(spark, data_dir)
    return score_quality(
        docs, train_quality_classifier(spark, docs, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages and return per-document counts and an output checksum."""
    return remove_repeats(_read_texts(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_report(plan_standard_mix(docs)).drop("shards")


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for the top 20 neighbours of every 20th vector by inner product."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
