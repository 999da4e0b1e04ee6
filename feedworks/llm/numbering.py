"""Number the rows of large groups without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.session import stored


def numbered(df: DataFrame, group: str, order: list[Column], name: str, cells: int = 1024) -> DataFrame:
    """``df`` with ``name``: the row's number in its ``group``, gapless from 0.

    Rows of a group are dealt by a hash of ``order`` to ``cells`` cells. Cells are
    counted first; a row's number is the count of all cells before its own plus
    its place, by ``order``, within the cell.
    """
    dealt = df.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    counts = dealt.groupBy(group, "__cell").count()
    earlier = Window.partitionBy(group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        counts.select(
            F.col(group).alias("__group"),
            F.col("__cell").alias("__of"),
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"),
        ),
        "cell-starts",
    )
    place = F.row_number().over(Window.partitionBy(group, "__cell").orderBy(*order)) - 1
    placed = dealt.withColumn("__nth", place)
    joined = placed.join(starts, placed[group].eqNullSafe(starts["__group"]) & (placed["__cell"] == starts["__of"]))
    return joined.withColumn(name, F.col("__start") + F.col("__nth")).drop(
        "__cell", "__nth", "__group", "__of", "__start"
    )
