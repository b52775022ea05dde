"""Run NumPy code inside Spark tasks on Arrow batches of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerwatch.llm.columns import extract_struct_fields, unique_column_name

CHUNK_LENGTH = 2**20

_ROWS_PER_OUTPUT_BATCH = 4_096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured. This does not affect results.

    Text data fills Spark's default 64 MB batches, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def chunk_ranges(values: pa.Array, chunk_length: int = CHUNK_LENGTH) -> Iterator[slice]:
    """Return consecutive row slices whose binary or list values have a total length of about `chunk_length`.

    Values are never split, so task memory is bounded by one chunk plus the longest value.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // chunk_length
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return itertools.starmap(slice, itertools.pairwise(offsets))


def append_columns(
    df: DataFrame,
    input_column: Column,
    output_ddl: str,
    transform_fn: Callable[[Iterator[pa.Array]], Iterable[Sequence[pa.Array]]],
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Add the columns defined by `output_ddl`, replacing existing columns with the same names.

    In each task, `transform_fn` maps chunks of `input_column` to one array per output column. Other columns
    stay in the JVM, and a downstream filter on an output column does not re-evaluate the UDF.
    """
    _set_default_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    field_names = schema.names

    @F.arrow_udf(schema)
    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_ranges(batch, chunk_length)
        )
        yield from (
            pa.StructArray.from_arrays(columns, field_names)
            for columns in transform_fn(chunks)
        )
        # The worker process outlives the task and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    result_column = unique_column_name(df, "result")
    result_df = df.withColumn(
        result_column, F.explode(F.array(process_partition(input_column)))
    )
    return result_df.withColumns(
        extract_struct_fields(result_column, field_names)
    ).drop(result_column)


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = batch[key_column].to_numpy()
        for start, stop in itertools.pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            yield keys[start], batch.slice(start, stop - start)


def map_tiles(
    df: DataFrame, tile_fn: Callable[[pa.RecordBatch], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Group rows by the long column `tile`, apply `tile_fn` to each group, and return the yielded tuples as rows.

    The caller must keep tiles small. That produces many tiles, so they share Arrow batches to avoid
    the per-group round trip to Python that `applyInArrow` would incur.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = itertools.groupby(
            _split_batches_by_key(batches, "tile"), lambda keyed_batch: keyed_batch[0]
        )
        results = (
            row
            for _, group in tiles
            for row in tile_fn(pa.concat_batches([batch for _, batch in group]))
        )
        for output_rows in itertools.batched(results, _ROWS_PER_OUTPUT_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
