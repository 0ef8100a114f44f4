"""Replacing partitions of stored tables in one step that survives a stop.

Spark replaces a table's partitions one write at a time, so a run that stops
halfway can leave one table new and another old, or a partition missing.  Here
the new rows of all tables are first stored beside them.  Then a single journal
file, which is either there or not, declares them complete.  Only then are the tables'
partitions overwritten, and a second journal file closes the step.  A run that finds a
declared but unclosed step carries it out again from the stored rows, which
gives the same tables however far the first try came.

One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_lake.sources.sinks import path_exists
from traffic_lake.sources.tables import overwrite_partitions, read_table, write_table

JOURNAL = "step string, part int, state string, table string, partition string, emptied array<string>, started timestamp"

#: Column of stored rows that says which file of the table each belongs to, if the job cares.
FILE_NO = "__file_no"

#: Spark's folder for rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Replacement:
    """New content for some partitions of the table at ``path``, which is partitioned by the column ``partition``.

    Partitions that ``rows`` have are replaced; of those, and of any others named in
    ``emptied`` (as text, ``NO_VALUE`` for null), nothing old remains.  ``check`` gets the stored new rows and raises an
    error if the old ones must stay.
    """

    path: str
    rows: DataFrame
    partition: str = "log_date"
    emptied: tuple[str, ...] = ()
    check: Callable[[DataFrame], None] | None = None


def _under(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_journal(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, JOURNAL.rsplit(",", 1)[0]).withColumn("started", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        _under(root, "journal")
    )


def _staged(root: str, step: str, part: int) -> str:
    return _under(root, f"staged/{step}/{part}")


def _overwrite(spark: SparkSession, staged: str, table: str, partition: str, emptied: list[str]) -> None:
    rows = read_table(spark, staged)
    if FILE_NO in rows.columns:
        files = rows.agg(F.max(FILE_NO)).first()[0]
        if files is not None:
            placed = rows.repartitionById(files + 1, F.col(FILE_NO)).drop(FILE_NO)
            placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table)
        rows = rows.drop(FILE_NO)
    else:
        overwrite_partitions(rows, table, partition)
    new = {NO_VALUE if row[0] is None else str(row[0]) for row in rows.select(partition).distinct().collect()} if emptied else set()
    nothing = rows.drop(partition).limit(0)
    for value in emptied:
        folder = _under(table, f"{partition}={value}")
        if value not in new and path_exists(spark, folder):
            write_table(nothing, folder, mode="overwrite")


def _close(spark: SparkSession, root: str, state: str, steps: set[str]) -> None:
    if steps:
        _write_journal(spark, root, [(step, None, state, None, None, None) for step in sorted(steps)])


def finish_replacements(spark: SparkSession, root: str) -> int:
    """Carry out the steps that were declared complete but not closed; returns how many there were.

    Stored rows of closed steps are then overwritten by none, so that no copy outlives a later erasure.
    """
    if not path_exists(spark, _under(root, "journal")):
        return 0
    journal = read_table(spark, _under(root, "journal"), JOURNAL)
    cleared = journal.where("state = 'cleared'").select("step")
    # Only a stopped run leaves steps behind, so these are few, with a row for each of their tables.
    entries = journal.join(cleared, "step", "left_anti").orderBy("started", "step", "part").collect()
    closed = {row.step for row in entries if row.state == "closed"}
    parts = [row for row in entries if row.state == "complete"]
    waiting = [row for row in parts if row.step not in closed]
    for row in waiting:
        _overwrite(spark, _staged(root, row.step, row.part), row.table, row.partition, row.emptied)
    _close(spark, root, "closed", {row.step for row in waiting})
    for row in parts:
        staged = _staged(root, row.step, row.part)
        write_table(spark.createDataFrame([], read_table(spark, staged).schema), staged, mode="overwrite")
    _close(spark, root, "cleared", {row.step for row in parts})
    return len({row.step for row in waiting})


def replace_partitions(spark: SparkSession, root: str, changes: list[Replacement]) -> None:
    """Make all ``changes`` as one step; ``root`` is the folder for the journal and the stored rows.

    New rows may be computed from the very tables that change.
    """
    finish_replacements(spark, root)
    step = uuid.uuid4().hex
    for part, change in enumerate(changes):
        write_table(change.rows, _staged(root, step, part), mode="error")
        if change.check is not None:
            change.check(read_table(spark, _staged(root, step, part)))
    _write_journal(spark, root, [(step, part, "complete", c.path, c.partition, list(c.emptied)) for part, c in enumerate(changes)])
    finish_replacements(spark, root)
