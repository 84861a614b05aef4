"""Order statistics per group that stay balanced when one group is huge.

``top_k_per_group`` ranks with ``row_number`` and keeps ranks up to k; Spark
plans the filter as a window group limit, so every map task forwards at most k
rows per group and a hot group never reaches one reducer whole.

``exact_quantiles`` finds exact discrete quantiles without gathering a group in
one task: rows are range-partitioned on (group, value, tie-break), which splits
a large group over many chunks; chunk sizes give each target rank's chunk and
offset; only the target chunks are then ranked, one chunk per task.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import shared_dir


def top_k_per_group(frame: DataFrame, group: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn(rank_col, rank.cast("int")).filter(F.col(rank_col) <= k)


def exact_quantiles(frame: DataFrame, group: str, value: str, tiebreak: list[str],
                    probs: dict[str, float], count_col: str = "n",
                    chunks: int | None = None) -> DataFrame:
    """Exact discrete quantiles of ``value`` per ``group``.

    For each ``name: p`` the result column ``name`` holds the smallest value v
    of the group such that at least ``p * n`` of its rows have a value <= v
    (a value that occurs, never interpolated). ``count_col`` holds n.
    ``tiebreak`` columns must make (group, value, tiebreak) unique.

    Runs one job up front to freeze chunk boundaries: the range-partitioned rows
    are checkpointed to the shared checkpoint folder, so a lost executor
    recomputes nothing and the chunk ids stay stable.
    """
    spark = frame.sparkSession
    shared_dir(spark)
    if chunks is None:
        chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, value, *tiebreak]
    chunked = (frame.select(*keys)
               .repartitionByRange(chunks, *keys)
               .withColumn("_chunk", F.spark_partition_id())
               .checkpoint(eager=True))

    sizes = chunked.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    counts = sizes.groupBy(group).agg(F.sum("_size").cast("bigint").alias(count_col))

    # Target rank k = ceil(p * n), computed in exact decimals.
    targets = counts.select(group, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_name"),
                 F.ceil(F.lit(Decimal(str(p))) * F.col(count_col)).cast("bigint").alias("_k"))
        for name, p in probs.items()])).alias("_t")).select(group, "_t._name", "_t._k")
    located = (targets.join(sizes, group)
               .filter((F.col("_before") < F.col("_k"))
                       & (F.col("_k") <= F.col("_before") + F.col("_size")))
               .select(group, "_chunk", "_name", (F.col("_k") - F.col("_before")).alias("_j")))

    in_chunk = Window.partitionBy(group, "_chunk", "_name").orderBy(value, *tiebreak)
    picked = (chunked.join(located, [group, "_chunk"])
              .withColumn("_rn", F.row_number().over(in_chunk))
              .filter(F.col("_rn") == F.col("_j"))
              .select(group, "_name", value))
    wide = picked.groupBy(group).pivot("_name", list(probs)).agg(F.first(value))
    return counts.join(wide, group).select(group, count_col, *list(probs))
