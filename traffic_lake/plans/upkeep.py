"""Table upkeep: merges the many small files that incremental and streaming loads leave in stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traffic_lake.plans.replacement import FILE_NO, Replacement, finish_replacements, replace_partitions
from traffic_lake.schemas import REQUESTS
from traffic_lake.sources.tables import read_table, stored_small

TARGET_BYTES = 128 << 20


class RowsChangedError(RuntimeError):
    """Raised when merged files do not hold exactly the rows of the files they would replace."""


def merge_plan(table: DataFrame, partition: str = "log_date", target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Which files of a stored table to put together: (partition, file, part), for partitions where that saves files.

    The files of a partition, smallest first, fill one part after the other up to
    ``target_bytes``.  Only file names and sizes are read, no column.
    """
    files = table.select(F.col(partition).alias("partition"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    sorted_files = F.sort_array(F.collect_list(F.struct("size", "file")))
    # Each file opens a new part if it no longer fits into the last one.
    start = F.expr("struct(cast(-1 as int) as part, 0L as filled, cast(array() as array<struct<file: string, part: int>>) as placed)")

    def place(state, file):
        opens = (state["part"] < 0) | (state["filled"] + file["size"] > target_bytes)
        part = F.when(opens, state["part"] + 1).otherwise(state["part"])
        filled = F.when(opens, file["size"]).otherwise(state["filled"] + file["size"])
        placed = F.concat(state["placed"], F.array(F.struct(file["file"].alias("file"), part.alias("part"))))
        return F.struct(part.alias("part"), filled.alias("filled"), placed.alias("placed"))

    packed = files.groupBy("partition").agg(sorted_files.alias("files")).withColumn("plan", F.aggregate("files", start, place))
    return packed.where(F.col("plan.part") + 1 < F.size("files")).select("partition", F.inline("plan.placed"))


def _fingerprint(rows: DataFrame, columns: list[str], partition: str) -> DataFrame:
    """Rows of each partition and the sum of their hashes, which no lost, doubled or changed row leaves as it was."""
    return rows.groupBy(partition).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def compact_partitions(
    spark: SparkSession, path: str, state_root: str, schema: StructType = REQUESTS, partition: str = "log_date", target_bytes: int = TARGET_BYTES, at_once: int = 100
) -> int:
    """Merge small files in the table at ``path`` and return how many partitions were rewritten.

    A partition with less data than ``target_bytes`` ends in one file, a larger
    one in files of about that size.  Partitions that need no merging are not touched, so
    a second run rewrites nothing.  Merged rows are stored under ``state_root``
    and compared with the old ones before they replace them; a stopped run, started
    again, first finishes what it had begun.  ``at_once`` partitions are merged in one step.
    """
    finish_replacements(spark, state_root)
    rewritten: set = set()
    columns = [field.name for field in schema.fields]
    while True:
        table = read_table(spark, path, schema)
        plan = stored_small(merge_plan(table, partition, target_bytes), "merge-plan")
        chosen = plan.select("partition").distinct().orderBy("partition").limit(at_once)
        values = [row.partition for row in chosen.collect()]
        if not values:
            return len(rewritten)
        wanted = F.col(partition).isin([v for v in values if v is not None])
        wanted = wanted | F.col(partition).isNull() if None in values else wanted
        # One row for each file of the chosen partitions, so one task numbers them.
        number = F.dense_rank().over(Window.orderBy("partition", "part")) - 1
        numbered = plan.join(chosen, plan["partition"].eqNullSafe(chosen["partition"]), "left_semi").select(
            F.col("partition").alias("__partition"), F.col("file").alias("__file"), number.alias(FILE_NO)
        )
        old = table.where(wanted)
        located = old.select("*", F.col("_metadata.file_name").alias("__name"))
        same_file = located[partition].eqNullSafe(numbered["__partition"]) & (located["__name"] == numbered["__file"])
        merged = located.join(numbered, same_file).select(*columns, FILE_NO)

        def check(stored: DataFrame, old: DataFrame = old) -> None:
            before, after = _fingerprint(old, columns, partition), _fingerprint(stored, columns, partition)
            if before.exceptAll(after).union(after.exceptAll(before)).take(1):
                raise RowsChangedError(f"merged files of {path} would not hold the same rows")

        replace_partitions(spark, state_root, [Replacement(path, merged, partition, check=check)])
        rewritten.update(values)
