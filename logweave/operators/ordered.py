"""Ordered scans that stay spread over many tasks.

A window partitioned by a hot key sorts all of that key's rows in one task.
``previous_in_order`` gives each row the values of the row before it within
its group, but cuts every group into slices first: ``lag`` runs inside each
slice, and the first row of a slice takes the last row of the previous
non-empty slice, found from one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, group: list[str], order: list[str], values: list[str],
                      slice_of: Column) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: its value on the previous row of the group.

    Rows are ordered by ``order`` (ascending, with ``values`` as tie-breakers)
    and ``slice_of`` must not decrease along that order.  The first row of a
    group gets nulls.
    """
    s = df.withColumn("_slice", slice_of)
    w = Window.partitionBy(*group, "_slice").orderBy(*order, *values)
    s = s.withColumn("_rn", F.row_number().over(w))
    for v in values:
        s = s.withColumn(f"prev_{v}", F.lag(v).over(w))
    last = (s.groupBy(*group, "_slice")
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]))
                 .alias("_last")))
    ws = Window.partitionBy(*group).orderBy("_slice")
    before = (last.withColumn("_before", F.lag("_last").over(ws))
              .select(*group, "_slice", "_before"))
    firsts = s.filter(F.col("_rn") == 1).join(before, [*group, "_slice"], "left")
    for i, v in enumerate(values):
        firsts = firsts.withColumn(f"prev_{v}", F.col("_before").getField(f"_v{i}"))
    firsts = firsts.drop("_before")
    rest = s.filter(F.col("_rn") > 1)
    return rest.unionByName(firsts).drop("_slice", "_rn")


def ordinal_in_order(df: DataFrame, group: list[str], order: str, slice_of: Column,
                     name: str = "ordinal") -> DataFrame:
    """Number rows 1..n per group in ascending ``order``, spread over slices.

    Each (group, slice) is numbered locally; a slice then adds the number of
    rows of the group's earlier slices, taken from one count per slice.
    ``slice_of`` must not decrease along ``order``.
    """
    s = df.withColumn("_slice", slice_of)
    local = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(order))
    s = s.withColumn("_local", local)
    sizes = s.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (s.join(sizes.select(*group, "_slice", "_before"), [*group, "_slice"], "inner")
            .withColumn(name, (F.col("_local") + F.col("_before")).cast("bigint"))
            .drop("_slice", "_local", "_before"))


def last_before(df: DataFrame, group: list[str], order: list[Column], value: str,
                slice_of: Column) -> DataFrame:
    """Replace ``value`` by its last non-null value on the rows before, within the group.

    ``order`` sorts the rows ascending, and ``slice_of`` must not decrease along
    it.  A slice looks back into earlier ones through one summary row per slice.
    Rows with a null in ``group`` are dropped.
    """
    so_far = (Window.unboundedPreceding, -1)
    s = df.withColumn("_slice", slice_of)
    ends = (s.where(F.col(value).isNotNull()).groupBy(*group, "_slice")
            .agg(F.max_by(value, F.struct(*order)).alias("_end")))
    slices = s.select(*group, "_slice").distinct().join(ends, [*group, "_slice"], "left")
    far = slices.withColumn("_far", F.last("_end", ignorenulls=True).over(
        Window.partitionBy(*group).orderBy("_slice").rowsBetween(*so_far))).drop("_end")
    near = F.last(value, ignorenulls=True).over(
        Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(*so_far))
    return (s.withColumn(value, near).join(far, [*group, "_slice"])
            .withColumn(value, F.coalesce(value, "_far")).drop("_far", "_slice"))
