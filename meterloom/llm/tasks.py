"""Running numpy code inside Spark tasks, on a bounded amount of text at a time."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from meterloom.functions.columns import as_column

CHUNK_BYTES = 2 << 20

# One array or list for each column of a result, in the order of its schema.
Columns = Sequence


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Send an object of bounded size to every executor, together with the code of its classes."""

    class WithCode:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(WithCode())


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``work`` once per partition; it turns Arrow batches into batches of columns."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(struct)

    def run(batches):
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow)

    run.__name__ = work.__name__
    return df.mapInArrow(run, struct)


def map_groups(
    groups: GroupedData, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Call ``work`` once per group. The caller must have bounded the size of every group."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(table):
        return pa.table(list(work(table)), schema=arrow)

    run.__name__ = work.__name__
    return groups.applyInArrow(run, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of at most ``limit`` bytes beyond their first text, and their texts, null as empty."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
        for start, stop in pairwise([*starts, len(sizes)]):
            chunk = batch.slice(start, stop - start)
            yield chunk, chunk[column].fill_null("")


def with_text_features(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Columns],
    added: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` (all by default) and those that ``compute`` derives from the texts.

    An input column that is named like an added one is replaced. Nothing is shuffled.
    """
    new = StructType.fromDDL(added)
    wanted = df.columns if keep is None else keep
    kept = [name for name in wanted if name.lower() not in new.names]
    # Columns travel under their positions, since Python tasks cannot take every legal name.
    aliases = {name: f"_{n}" for n, name in enumerate(dict.fromkeys([text_col, *kept]))}
    sent = df.select(*(as_column(name).alias(alias) for name, alias in aliases.items()))
    sent = sent.withColumn("_0", sent["_0"].cast("string"))

    def annotated(batches):
        for chunk, texts in text_chunks(batches, "_0"):
            yield [*(chunk[aliases[name]] for name in kept), *compute(texts)]

    carried = [StructField(name, sent.schema[aliases[name]].dataType) for name in kept]
    return map_batches(sent, annotated, StructType([*carried, *new]))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts at ASCII white space.

    Gives the distinct words, every word of the texts as an index into those, and the number of
    words in each text.
    """
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.not_equal(flat, "")
    coded = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    return (
        coded.dictionary,
        coded.indices.to_numpy(),
        np.bincount(owners, minlength=len(texts)),
    )


def list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
