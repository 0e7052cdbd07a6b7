"""Documents in the order of their ids, spread over tasks by ranges of ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWEST = -(1 << 63)


def in_order(docs: DataFrame, id_col: str, columns: list[str], with_next: bool = False,
             before_shuffle: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``columns`` of all rows in ranges of ids, with one or more adjoining ranges per partition, sorted by id.

    Adds ``_range``, the number of the range; ranges ascend with the ids. There
    are as many as ``spark.sql.shuffle.partitions`` says. Rows without an id
    come first, and rows of one id are ordered by their columns.

    ``with_next`` ends each range with the row that follows it (after the last
    range: the very first row), marked by ``_tail``. Should several rows share
    that row's id, all of them follow, and the first is the one that counts.

    ``before_shuffle`` may replace the columns, all but the id and those that
    begin with ``_``, by others that take less room to send.
    """
    spark = docs.sparkSession
    rows = docs.select(*columns, F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)).alias("_key"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("_key", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    cuts = sorted({int(c) for c in cuts})
    below = F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col("_key"))
    number = F.array_size(below) if cuts else F.lit(0)
    rows = rows.withColumn("_range", number.cast("int"))
    if with_next:
        heads = sorted(tuple(r) for r in rows.groupBy("_range").agg(F.min("_key")).collect())
        before = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
        table = spark.createDataFrame(before, "_key long, _before int")
        rows = (rows.join(F.broadcast(table), "_key", "left")
                .withColumn("_at", F.explode(F.array_compact(F.array(
                    F.struct(F.col("_range").alias("r"), F.lit(False).alias("tail")),
                    F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("r"), F.lit(True).alias("tail")))))))
                .select(*columns, "_key", F.col("_at.r").alias("_range"), F.col("_at.tail").alias("_tail")))
    rows = before_shuffle(rows)
    others = [c for c in rows.columns if c not in (id_col, "_key", "_range", "_tail")]
    order = (["_range", "_tail"] if with_next else []) + ["_key"] + others
    return rows.repartitionById(len(cuts) + 1, F.col("_range")).sortWithinPartitions(*order)
