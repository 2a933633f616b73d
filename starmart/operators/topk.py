"""Ordering, top-k and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last_order(measure: str, *tie_break: str) -> list[Column]:
    """Sort by ``measure`` descending (NULL last), then ``tie_break`` ascending."""
    return [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str) -> DataFrame:
    """Up to ``k`` rows per group, ranked 1..k in ``order`` (ties broken by ``order``'s tail).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so even a group holding most rows sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
