"""Resolve the roots of parent-child hierarchies of any depth using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterloom.storage import materialize

# Pointer jumps between materializations. They reuse a single shuffle of the lookup table.
_JUMPS_PER_STEP = 3


def _materialize_pointers(pointers: DataFrame) -> tuple[DataFrame, int | None]:
    """Materialize the pointers and return them with the maximum depth among resolved entities."""
    observation = Observation()
    max_depth = F.max(F.when(F.col("settled"), F.col("links"))).alias("deepest")
    return (
        materialize(pointers.observe(observation, max_depth)),
        observation.get["deepest"],
    )


def _jump_pointers(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Point each entity at its ancestor's ancestor. A root points to itself at distance 0."""
    return (
        pointers.drop("settled")
        .join(
            lookup.toDF("ancestor", "next_ancestor", "next_links", "settled"),
            "ancestor",
        )
        .select(
            "entity_id",
            F.col("next_ancestor").alias("ancestor"),
            (F.col("links") + F.col("next_links")).alias("links"),
            "settled",
        )
    )


def resolve_roots(entities: DataFrame) -> DataFrame:
    """Follow ``parent_id`` links to find the ``root_id`` and ``chain_depth`` of each ``entity_id``.

    A root has no parent among the entities. Both values are null if the chain leads into a cycle.
    Each iteration multiplies the distance a pointer spans, so the iteration count is logarithmic in
    the longest chain. Depths are contiguous: if an iteration resolves nothing at its maximum
    reachable depth, no deeper chain exists and every unresolved entity leads into a cycle.
    """
    known_parents = entities.select(F.col("entity_id").alias("known_parent"))
    # Entities without a parent join on their own ID to avoid skew from null keys.
    join_key = F.coalesce("parent_id", "entity_id")
    joined = entities.join(known_parents, join_key == F.col("known_parent"), "left")
    is_root = F.col("known_parent").isNull() | F.col("parent_id").isNull()
    latest, max_depth = _materialize_pointers(
        joined.select(
            "entity_id",
            F.coalesce("known_parent", "entity_id").alias("ancestor"),
            (~is_root).cast("bigint").alias("links"),
            is_root.alias("settled"),
        )
    )
    pointers, span = latest, 1
    while max_depth == span - 1:
        active_pointers = latest.filter("NOT settled")
        for _ in range(_JUMPS_PER_STEP):
            active_pointers = _jump_pointers(active_pointers, pointers)
        latest, max_depth = _materialize_pointers(active_pointers)
        pointers = pointers.filter("settled").unionByName(latest)
        span *= _JUMPS_PER_STEP + 1

    return pointers.select(
        "entity_id",
        F.when(F.col("settled"), F.col("ancestor")).alias("root_id"),
        F.when(F.col("settled"), F.col("links").cast("int")).alias("chain_depth"),
    )
