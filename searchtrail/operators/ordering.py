"""Order-dependent operators that avoid processing a whole group in one task.

A window over `session_id` sorts an entire bot session in a single task. These operators split each
group into ordered chunks, process them in parallel, and carry one row across each chunk boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from searchtrail.functions.arrays import constant_array
from searchtrail.storage.scratch import cached, materialize

CHUNK_WIDTH = 4096

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def chunk_index(position: Column, width: int = CHUNK_WIDTH) -> Column:
    """Return the index of the chunk containing `position`, with `width` positions per chunk."""
    return floor(position / width)


def pair_consecutive_rows(
    rows: DataFrame,
    key: str,
    position_col: str,
    *columns: str,
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Pair each distinct row in a group with the next one.

    Rows are ordered by the integer `position_col`, then by `columns`. The result contains `key`
    and the structs `this` and `next`; `next` is null for a group's last row. Rows are deduplicated
    before the shuffle, so a chunk holds at most a few rows for each of its `width` positions.
    Negative positions are assigned to the first chunk.
    """

    def assign_chunk(position: Column) -> Column:
        return greatest(chunk_index(position, width), lit(0)).alias("chunk")

    projection = [
        key,
        assign_chunk(col(position_col)),
        struct(position_col, *columns).alias("row"),
    ]
    # Few groups span multiple chunks, and this filter is pushed down to the scan.
    boundary_rows = _copy_boundary_rows(
        rows.filter(col(position_col) >= width).select(projection), key
    )
    sorted_run = col("run")
    pairs = inline(
        arrays_zip(sorted_run, F.slice(sorted_run, 2, size(sorted_run)))
    ).alias("this", "next")
    return (
        rows.select(projection)
        .unionByName(boundary_rows)
        .groupBy(key, "chunk")
        .agg(sort_array(collect_set("row")).alias("run"))
        .select(key, "chunk", pairs)
        .filter(assign_chunk(col("this")[position_col]) == col("chunk"))
        .drop("chunk")
    )


def _copy_boundary_rows(later_chunks: DataFrame, key: str) -> DataFrame:
    """Return the first row of each chunk in `later_chunks`, reassigned to the preceding chunk."""
    first_rows = later_chunks.groupBy(key, "chunk").agg(F.min("row").alias("row"))
    window = Window.partitionBy(key).orderBy("chunk")
    return first_rows.withColumn("chunk", lag("chunk", default=0).over(window))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    **measures: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over each group's rows, up to the current row and its ties.

    Pass each measure as `name=(agg_fn, value)`, where `agg_fn` is `F.sum`, `F.min` or `F.max`. Rows
    are ordered by `chunk`, then by the `order` columns, which must not be null. A group known to be
    small may use a null `chunk` for all its rows, and then costs no more than a plain window.
    """
    values = {name: value for name, (_, value) in measures.items()}
    chunked = rows.withColumns({**values, "_chunk": chunk, "_carried": lit(False)})

    prior_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        chunked.filter(col("_chunk").isNotNull())
        .groupBy(*keys, "_chunk")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .withColumns(
            {
                name: agg_fn(name).over(prior_chunks)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .withColumn("_carried", lit(True))
    )

    # The carry row has nulls in the order columns, so it sorts first in its chunk.
    running_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return (
        chunked.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter(~col("_carried"))
        .drop("_chunk", "_carried")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most `n`
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a parallel sort.

    Rows are numbered within each sorted partition. Only partition sizes are collected to the driver.
    """
    return _with_row_numbers(
        materialize(_sort_with_monotonic_id(rows, order), "sorted"), name
    )


@contextmanager
def numbered_in_order(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> Iterator[DataFrame]:
    """Yield rows numbered as in `with_global_row_number`, keeping sorted partitions for writing."""
    with cached(_sort_with_monotonic_id(rows, order)) as sorted_rows:
        yield _with_row_numbers(sorted_rows, name)


def _sort_with_monotonic_id(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    return rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())


def _with_row_numbers(sorted_rows: DataFrame, name: str) -> DataFrame:
    partition_id = shiftright("_id", _ROW_INDEX_BITS).cast("int")
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_index = col("_id").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    row_number = get(constant_array(list(offsets), "bigint"), partition_id) + row_index
    return sorted_rows.select(row_number.alias(name), "*").drop("_id")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the inclusive cumulative count for each value (`through`) and the group's `total`.

    A histogram has one row per group and distinct value, so the window size is bounded by the
    value range, regardless of the number of observations.
    """
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "through": F.sum(count_col).over(window.orderBy(value_col)),
            "total": F.sum(count_col).over(window),
        }
    )


def histogram_median(value_col: str) -> Column:
    """Compute the exact median as an aggregate over the output of `with_cumulative_counts`."""
    lower = F.min(when(2 * col("through") >= col("total"), col(value_col)))
    upper = F.min(when(2 * col("through") > col("total"), col(value_col)))
    return (lower + upper) / 2
