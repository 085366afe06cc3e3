"""Small test tables and helpers. All text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.compare import frame

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id, number, score, spans, size, shard, fingerprint, group, row, id_hash, content_hash, key, "
    "label, start, host, path, vector, copies, _0, _lane, `a.b`, `two words`"
).split(", ")


def generate_text(seed: int, n_words: int, alphabet: str = "aeionrst") -> str:
    """Generate random words over ``alphabet`` with a Zipf-like frequency distribution."""
    rng = random.Random(alphabet)
    vocabulary = ["".join(rng.choices(alphabet, k=2 + n % 7)) for n in range(300)]
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


# Null, empty, blank, very long and non-ASCII texts, plus null IDs and duplicate IDs and rows.
EDGE_CASE_TEXTS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "One"),
    (9004, "ÉCOLE École\u00a0İstanbul \x1c 東京 🙂 ſecret \u212a"),
    (9005, generate_text(5, 80_000)),
    (None, generate_text(6, 70)),
    (None, generate_text(7, 70)),
    (9006, generate_text(8, 70)),
    (9006, generate_text(8, 70)),
    (9007, generate_text(9, 70)),
    (9007, generate_text(10, 70)),
    (-3, "  padded\0 text  "),
]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_texts_df(spark, rows):
    """Create a multi-partition DataFrame of IDs and texts, plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(frame(spark, rows, "doc_id long, text string"))


def write_table(spark, data_dir, name, rows, schema):
    pq.write_table(frame(spark, rows, schema).toArrow(), f"{data_dir}/{name}.parquet")


def read_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
