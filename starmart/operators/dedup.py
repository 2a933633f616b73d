"""Keep one whole row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row_per_key(
    df: DataFrame,
    key: str,
    attrs: list[str],
    key_alias: str | None = None,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct ``key`` (NULL is one key) with one source row's ``attrs``.

    The attributes are taken together from one row, never mixed across rows.
    The tuple that occurs most often for the key wins, ties going to the
    smallest tuple (NULLs first): a stray variant such as an upper-cased name
    loses to the usual spelling, and the choice is the same for any
    partitioning, row order or rerun.

    Both steps aggregate partially on the map side: rows are first counted
    per (key, tuple), so a hot key reaches the shuffle as a few rows per task.
    ``measures`` maps output names to sum or count aggregates computed in the
    same passes (summed per tuple, then per key).
    """
    measures = measures or {}
    per_tuple = df.groupBy(key, *attrs).agg(
        F.count(F.lit(1)).alias("_n"), *[agg.alias(name) for name, agg in measures.items()])
    best = F.min(F.struct((-F.col("_n")).alias("_rank"), F.struct(*attrs).alias("_t")))
    picked = per_tuple.groupBy(key).agg(best.alias("_best"), *[F.sum(name).alias(name) for name in measures])
    return picked.select(
        F.col(key).alias(key_alias or key), *[F.col(f"_best._t.{a}").alias(a) for a in attrs], *measures)
