"""Load incoming usage facts and incrementally maintain their totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.numbers import exact_sum
from meterloom.functions.periods import period_key
from meterloom.operators.copies import distinct_rows
from meterloom.operators.joins import fits_broadcast, join_evenly
from meterloom.operators.usage import (
    filter_attributed_facts,
    deduplicate_facts,
    fact_period,
)
from meterloom.schemas import PERIOD_START, SPACE_PERIOD, TABLE_SCHEMAS
from meterloom.sinks.period_table import PeriodTable, collect_period_keys
from meterloom.storage import Folder, materialize, unsorted_writes

LOADED = "loaded"

_TOTAL_KEYS = (*SPACE_PERIOD, "entity_id")
_STORED_FACTS = f"""
    {TABLE_SCHEMAS["usage_facts"]}, verdict string, area string, {PERIOD_START} bigint
"""


def _select_space_lookup(
    facts: DataFrame, workspaces: DataFrame
) -> tuple[DataFrame, bool]:
    """Return ``(known spaces, True)`` if broadcastable, else ``(unknown spaces in facts, False)``."""
    known_spaces = workspaces.select("space_id")
    if fits_broadcast(known_spaces):
        return known_spaces, True
    # Avoid an anti join: Spark may push it below ``distinct`` and run it against every fact.
    fact_spaces = facts.select("space_id").distinct()
    joined = fact_spaces.join(
        known_spaces.withColumn("is_open", F.lit(True)), "space_id", "left"
    )
    return (
        materialize(joined.filter(F.col("is_open").isNull()).select("space_id")),
        False,
    )


def with_validation_verdict(
    facts: DataFrame, spaces: DataFrame, is_allowlist: bool = True
) -> DataFrame:
    """Add ``verdict``: unknown_space, no_entity, no_amount or loaded, checked in that order.

    ``spaces`` lists the known spaces if ``is_allowlist`` is true, otherwise all unknown spaces.
    """
    lookup = spaces.select("space_id", F.lit(True).alias("is_listed"))
    is_unknown = F.col("space_id").isNull() | (
        F.col("is_listed").isNotNull() != is_allowlist
    )
    verdict = (
        F.when(is_unknown, "unknown_space")
        .when(F.col("entity_id").isNull() | F.col("entity_table").isNull(), "no_entity")
        .when(F.col("amount").isNull(), "no_amount")
        .otherwise(LOADED)
    )
    joined = join_evenly(facts, lookup, ["space_id"], "fact_id", "left")
    return joined.select(*facts.columns, verdict.alias("verdict"))


@dataclass(frozen=True)
class FactStore:
    """Fact table and quarantine, stored under ``path`` in ``area=table`` and ``area=quarantine``.

    Both are partitioned by period and populated by a single write.
    """

    spark: SparkSession
    path: str

    def load(self, facts: DataFrame, workspaces: DataFrame) -> None:
        """Append only facts that are not already stored, so loads are idempotent and resumable."""
        incoming = facts.select("*", fact_period())
        new_facts = distinct_rows(incoming, "fact_id")
        if Folder(self.spark, self.path).has_data():
            existing = self.everything().filter(
                period_key().isin(collect_period_keys(incoming))
            )
            new_facts = new_facts.join(existing, "fact_id", "left_anti")
        area = F.when(F.col("verdict") == LOADED, "table").otherwise("quarantine")
        routed = with_validation_verdict(
            new_facts, *_select_space_lookup(facts, workspaces)
        ).withColumn("area", area)
        with unsorted_writes(self.spark):
            routed.write.mode("append").partitionBy("area", PERIOD_START).parquet(
                self.path
            )

    def everything(self) -> DataFrame:
        return self.spark.read.schema(_STORED_FACTS).parquet(self.path)

    def table(self) -> DataFrame:
        return (
            self.everything().filter(F.col("area") == "table").drop("area", "verdict")
        )

    def quarantine(self) -> DataFrame:
        return self.everything().filter(F.col("area") == "quarantine").drop("area")

    def summary(self) -> DataFrame:
        """Return the fact count, space count and total usage of stored facts by period and verdict."""
        return (
            self.everything()
            .groupBy(PERIOD_START, "verdict")
            .agg(
                F.count("*").alias("fact_count"),
                F.count_distinct("space_id").alias("space_count"),
                exact_sum("amount").alias("usage_total"),
            )
        )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_TOTAL_KEYS).agg(
        F.sum("usage_total").alias("usage_total"),
        F.sum("fact_count").alias("fact_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def merge_usage_totals(facts: DataFrame, table: PeriodTable, load: int) -> None:
    """Merge a numbered load of facts into the stored decimal totals per entity and period.

    Earlier facts are not reread, so all duplicates of a fact must arrive in the same load. This
    holds when loads are split by ``received_at``. Previously applied loads are skipped.
    """
    if table.has_applied(load):
        return
    deduplicated = deduplicate_facts(
        filter_attributed_facts(facts), "space_id", fact_period(), "entity_id", "amount"
    )
    increments = deduplicated.groupBy(*_TOTAL_KEYS).agg(
        F.sum("amount").alias("usage_total"),
        F.count("*").alias("fact_count"),
        F.lit(load).alias("first_load"),
        F.lit(load).alias("last_load"),
    )
    table.merge(increments, _aggregate_totals, load)
