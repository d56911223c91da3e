"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.runtime import materialize


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add a running total ``name`` and a grand total ``all_name`` for each named non-null measure.

    ``order_by`` must order the rows without ties. Rows are range-partitioned on it, and each
    partition's running sum is offset by the totals of the preceding partitions. Range boundaries
    are sampled, so a scratch table keeps them consistent across both reads. It is much smaller
    than a checkpoint, and computing the partition totals reads only its measure columns.
    """
    value_columns = {name: f"_own_{name}" for name in measures}
    partitioned = materialize(
        rows.withColumns(
            {value_columns[name]: measure for name, measure in measures.items()}
        )
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )

    # One row per shuffle partition, which bounds the size of these windows and the broadcast.
    partition_totals = partitioned.groupBy("_range").agg(
        *[F.sum(c).alias(c) for c in value_columns.values()]
    )
    offset_window = Window.orderBy("_range")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "_range",
        *[
            F.sum(c).over(preceding_window).alias(f"_before_{name}")
            for name, c in value_columns.items()
        ],
        *[
            F.sum(c).over(full_window).alias(f"all_{name}")
            for name, c in value_columns.items()
        ],
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *rows.columns,
        *[
            (
                F.sum(c).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
            ).alias(name)
            for name, c in value_columns.items()
        ],
        *[f"all_{name}" for name in measures],
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must order the rows without ties."""
    return with_running_totals(rows, order_by, **{output_column: F.lit(1)}).drop(
        f"all_{output_column}"
    )


def number_rows_within_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Number the rows of each group from 1 without shuffling a whole group to one task.

    A sentinel row after each group subtracts the group's size to reset the running count.
    """
    reset_rows = rows.groupBy(*group_by).agg((-F.count("*")).alias("_step"))
    steps = rows.withColumn("_step", F.lit(1)).unionByName(
        reset_rows, allowMissingColumns=True
    )
    step = F.col("_step")
    numbered = with_running_totals(
        steps, [*group_by, step < 0, *order_by], **{output_column: step}
    )
    return numbered.filter(step > 0).select(*rows.columns, output_column)
