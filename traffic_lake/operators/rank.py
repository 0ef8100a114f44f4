"""Top-k helpers with a deterministic tie-break.

Ties are always broken by the key, ascending in binary string order, so
results never depend on partitioning or task timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(score: str | Sequence[str], key: str | Sequence[str]) -> list[Column]:
    scores = [score] if isinstance(score, str) else list(score)
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(s).desc() for s in scores] + [F.col(k).asc() for k in keys]


def top_n(df: DataFrame, score: str | Sequence[str], key: str | Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest ``score``, ties to the smaller ``key``.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top ``n`` and only those rows reach the final merge.
    """
    return df.orderBy(*_order(score, key)).limit(n)


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    score: str | Sequence[str],
    key: str | Sequence[str],
    n: int,
    rank_col: str | None = None,
    first: Sequence[Column] = (),
) -> DataFrame:
    """The ``n`` best rows of each group, ties to the smaller ``key``.

    A filter on ``row_number`` plans as ``WindowGroupLimit``: every task keeps
    its best ``n`` rows per group before the shuffle, so a group with many
    candidates never moves them all to one task.  ``first`` orders before the
    score (for example to put nulls last).
    """
    groups = [group] if isinstance(group, str) else list(group)
    rank_name = rank_col or "__rank"
    window = Window.partitionBy(*groups).orderBy(*first, *_order(score, key))
    ranked = df.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= n)
    return ranked if rank_col else ranked.drop(rank_name)

