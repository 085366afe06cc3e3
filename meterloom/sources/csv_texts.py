"""Parse legacy CSV exports stored one file per row, each with its own header.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Here each
file is validated and tokenized with regular expressions, so it is loaded exactly or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import text_to_bigint, text_to_double
from meterloom.operators.flatten import RecordSchema, get_schema_fields
from meterloom.operators.records import with_evaluated
from meterloom.schemas import ENTITY_SCHEMA, METADATA_COLUMNS, RAW_COLUMN

# Possessive quantifiers keep matching linear and avoid stack growth on large files.
_FIELD = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_WELL_QUOTED_FILE = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"

_METADATA_TYPES = ("string", "string", "bigint", "bigint", "bigint")
_TYPE_PARSERS = {
    "string": lambda text: text,
    "bigint": text_to_bigint,
    "double": text_to_double,
    "boolean": lambda text: text.try_cast("boolean"),
}


def _split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, each an array of fields with quotes preserved."""
    lines = F.regexp_extract_all(text, F.lit(rf"\G({_RECORD})(?:\r?\n|\z)"))
    return F.transform(
        F.array_remove(lines, ""),
        lambda line: F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),")
        ),
    )


def _unquote(field: Column) -> Column:
    value = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), value)
        .otherwise(field)
    )


def validate_csv_texts(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Add each file's parsed ``records`` and ``header``, plus a rejection ``reason`` if invalid."""
    parsed_df = with_evaluated(files, "records", _split_records(F.col(text_col)))
    with_header = with_evaluated(
        parsed_df, "header", F.transform(F.get("records", 0), _unquote)
    )
    missing_cols = F.array_except(F.lit(list(METADATA_COLUMNS)), "header")
    is_ragged = F.exists(
        "records", lambda record: F.array_size(record) != F.array_size("header")
    )
    reason = (
        F.when(F.col(text_col).isNull(), "missing_file")
        .when(~F.col(text_col).rlike(_WELL_QUOTED_FILE), "broken_quotes")
        .when(F.col("header").isNull(), "empty_file")
        .when(F.array_size(missing_cols) > 0, "missing_metadata_column")
        .when(is_ragged, "wrong_field_count")
    )
    return with_evaluated(with_header, "reason", reason)


def align_records(
    validated_df: DataFrame,
    file_id_col: str = "export_id",
    schema: RecordSchema = ENTITY_SCHEMA,
) -> DataFrame:
    """Map the records of valid files to the flat table schema by header name."""
    types = dict(zip(METADATA_COLUMNS, _METADATA_TYPES, strict=True))
    types.update({field.name: field.column_type for field in get_schema_fields(schema)})
    types[RAW_COLUMN] = "string"

    positions = F.transform(
        F.lit(list(types)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    data_rows = F.slice("records", 2, F.array_size("records"))
    raw_values = F.transform(
        "positions", lambda position: _unquote(F.get("fields", position))
    )
    records = (
        validated_df.filter(F.col("reason").isNull())
        .select(file_id_col, "records", positions.alias("positions"))
        .select(
            file_id_col,
            "positions",
            F.posexplode(data_rows).alias("record_no", "fields"),
        )
    )
    typed_cols = (
        _TYPE_PARSERS[column_type](F.col("texts")[i]).alias(name)
        for i, (name, column_type) in enumerate(types.items())
    )
    return with_evaluated(records, "texts", raw_values).select(
        file_id_col, F.col("record_no").cast("bigint"), *typed_cols
    )


def invalid_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their original content and ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("records", "header")
