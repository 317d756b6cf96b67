"""Global orderings that stay distributed.

A window with no PARTITION BY pulls every row into one task. That is fine over
months or departure times, whose number is fixed, but not over passengers or
drivers, whose number grows with the data. These helpers give each row its
position in a global order without a single-task window:

1. range-partition on the sort key (equal keys land in the same partition) and
   sort within partitions;
2. stamp each row with its partition id and in-partition index, and checkpoint
   to the shared folder so both stay fixed;
3. count rows per partition (one row per partition, a bounded table), take
   running offsets and broadcast them;
4. position = partition offset + in-partition index + 1.

Ranks and tiles derive from positions with small aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.session import work_dir

POSITION = "_pos"


def global_positions(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None,
                     with_total: bool = False) -> DataFrame:
    """Add `_pos`, the 1-based position of each row in `order` (ties in any order).

    With `with_total`, also add `_total`, the number of rows.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stamped = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stamped.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy()))
        .select("_part", "_offset", "_total")
    )
    out = (
        stamped.join(F.broadcast(offsets), "_part")
        .withColumn(POSITION, F.col("_offset") + F.col("_index") + 1)
        .drop("_part", "_index", "_offset")
    )
    return out if with_total else out.drop("_total")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"_k_{k}" for k in keys])


def ranks_of_value(df: DataFrame, value: str, within: str, overall_name: str, within_name: str) -> DataFrame:
    """Add rank() by `value` descending (NULL first) over all rows, and the same within each `within`.

    Ranks are counted on the distinct values, with how many rows have each, and joined back once. However many rows share a
    value, they never meet in one task's sort. `within` is a column of few values.
    """
    spark = df.sparkSession
    work_dir(spark)
    order = F.col(value).desc_nulls_first()
    counts = (
        df.groupBy(within, value).agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order)
        .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    )
    # One row per partition and value of `within`: how many rows stand in the partitions before.
    earlier = Window.orderBy("_part").rangeBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("_part", within).agg(F.sum("_n").alias("_size"))
    offsets = sizes.select(
        "_part", within, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_size").over(Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_own_before"))
    n = F.sum("_n")
    with_equals = n.over(Window.partitionBy("_part").orderBy(order)) - n.over(Window.partitionBy("_part", value))
    own = n.over(Window.partitionBy("_part", within).orderBy(order)) - F.col("_n")
    placed = counts.select("_part", within, value, with_equals.alias("_here"), own.alias("_own_here"))
    ranks = _null_safe_join(placed, F.broadcast(offsets), ["_part", within]).select(
        within, value, (F.col("_before") + F.col("_here") + 1).cast("int").alias(overall_name),
        (F.col("_own_before") + F.col("_own_here") + 1).cast("int").alias(within_name))
    return _null_safe_join(df, ranks, [within, value])


def row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """row_number() over a global order; `order` should make rows distinct."""
    return global_positions(df, order).withColumn(name, F.col(POSITION).cast("int")).drop(POSITION)


def ntile_from_position(position: Column, total: Column, tiles: int) -> Column:
    """ntile(tiles) of a 1-based position among `total` rows.

    Each tile takes total div tiles rows and the first total mod tiles tiles one more.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - 1 - big) / q) + 1
    ).cast("int")


def ntiles(df: DataFrame, order: Sequence[Column], tiles: int, name: str = "ntile") -> DataFrame:
    """ntile(tiles) over a global order, computed from distributed positions."""
    positioned = global_positions(df, order, with_total=True)
    return (
        positioned.withColumn(name, ntile_from_position(F.col(POSITION), F.col("_total"), tiles))
        .drop(POSITION, "_total")
    )
