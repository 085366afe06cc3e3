"""URL allowlists and blocklists, matched on hashed host suffixes and path prefixes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.llm.joins import ROW_KEY, join_by_row_key, skew_safe_join, row_key

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Per-rule overhead in addition to its text: digest, hash prefix, verdict and row header.
_RULE_BYTES = 128


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _digest(col_name: str) -> Column:
    return F.unhex(F.sha2(col_name, 256))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per host and path. "block" sorts after "allow", so it wins conflicts."""
    host, path = F.col("host"), F.col("path")
    return (
        rules.select(_ascii_lower(host).alias("host"), path, "verdict")
        .fillna("", "path")
        .filter(
            (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
        )
        .filter(F.col("verdict").isin("allow", "block"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat(host, path).alias("rule"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            "verdict",
        )
    )


def _expand_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into host suffix and path prefix combinations at the lengths used by rules."""

    def explode_substrings(sizes: list[int], extract) -> Column:
        return F.explode(
            F.array_distinct(F.transform(F.lit(sizes).cast("array<int>"), extract))
        )

    def extract_host_suffix(count: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -count)

    return (
        urls.withColumn("suffix", explode_substrings(label_counts, extract_host_suffix))
        .withColumn(
            "prefix",
            explode_substrings(path_lengths, lambda length: F.left("path", length)),
        )
        .select(*ROW_KEY, F.concat("suffix", "prefix").alias("expression"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then the
    longer host, then block. URL expressions are joined to rules on the first ``prefix_bytes`` bytes
    of their SHA-256 digests, and matches are then verified against the full digest.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Unmatched
    pages get a null rule and the ``default`` verdict. Each input row produces one output row, even
    if its id is null or duplicated; other columns are ignored. A null rule path is treated as
    empty. Rules with no host, an unknown verdict or a non-empty path that does not start with
    ``/`` are ignored.
    """
    rules = _normalize_rules(rules)
    label_counts, path_lengths, rule_bytes = rules.agg(
        F.collect_set("labels"),
        F.collect_set("path_length"),
        F.sum(F.octet_length("rule") + _RULE_BYTES),
    ).first()

    url = F.coalesce(as_column(url_col), F.lit(""))
    urls = pages.select(
        *row_key(id_col, [url_col]),
        as_column(id_col).alias("id"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    hashed_urls = (
        _expand_url_expressions(urls, label_counts, path_lengths)
        .select(*ROW_KEY, _digest("expression").alias("digest"))
        .withColumn("short", F.substring("digest", 1, prefix_bytes))
    )
    hashed_rules = rules.withColumn("rule_digest", _digest("rule"))
    hashed_rules = hashed_rules.withColumn(
        "short", F.substring("rule_digest", 1, prefix_bytes)
    )

    precedence = F.struct(F.length("rule"), "labels", "verdict", "rule")
    best_matches = (
        skew_safe_join(
            hashed_urls, hashed_rules, ["short"], ROW_KEY, "inner", rule_bytes or 0
        )
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(*ROW_KEY)
        .agg(F.max(precedence).alias("best"))
    )
    return join_by_row_key(urls, best_matches).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
