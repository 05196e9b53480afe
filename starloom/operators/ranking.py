"""Skew-resistant top-k and running aggregates that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, spark_partition_id

from starloom.runtime import materialize


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_preceding_aggregates(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the strictly preceding rows of each ``by`` group.

    ``sums`` and ``maxima`` map output names to input columns; a group's first row gets 0 and null
    respectively. ``order`` must be unique within a group. Rows are range-partitioned and each partition
    is scanned independently, so the group-wide window processes only one total per partition.
    """
    sums, maxima = sums or {}, maxima or {}
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("range", spark_partition_id())
    )
    partition_totals = partitioned.groupBy(*by, "range").agg(
        *(expr(f"sum({column}) AS {name}") for name, column in sums.items()),
        *(expr(f"max({column}) AS {name}") for name, column in maxima.items()),
    )
    group_window = _preceding_window_sql(by, ["range"])
    partition_window = _preceding_window_sql([*by, "range"], order)
    preceding_totals = partition_totals.selectExpr(
        *by,
        "range",
        *(f"zeroifnull(sum({name}) {group_window}) AS {name}" for name in sums),
        *(f"max({name}) {group_window} AS {name}" for name in maxima),
    )
    return partitioned.join(preceding_totals, [*by, "range"]).selectExpr(
        *df.columns,
        *(
            f"{name} + zeroifnull(sum({column}) {partition_window}) AS {name}"
            for name, column in sums.items()
        ),
        *(
            f"greatest({name}, max({column}) {partition_window}) AS {name}"
            for name, column in maxima.items()
        ),
    )


def with_index(
    df: DataFrame, name: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 0-based row index within each group, sorted by ``order``, which must be unique."""
    return with_preceding_aggregates(
        df.withColumn("one", lit(1)), order, by, {name: "one"}
    ).drop("one")


def _preceding_window_sql(by: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
