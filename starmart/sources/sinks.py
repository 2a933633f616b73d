"""Parquet sinks: replace, append, and append stored in key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``: its rows and its schema."""
    df.write.mode("overwrite").parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` and return how many rows were written, counted during the write itself."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_append(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``, creating it if absent; a rerun adds them again."""
    df.write.mode("append").parquet(path)


def sorted_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition and sort by ``keys`` so that each file covers a narrow key range.

    Files written this way keep tight min/max statistics, so a reader's filter
    on the key skips most of them.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_sorted(
    df: DataFrame, path: str, keys: list[str], mode: str = "append", metrics: list[Column] | None = None
) -> dict:
    """Write ``df`` stored in ``keys`` order; returns ``metrics`` measured during the write.

    The metrics are gathered by an observation placed after the sort, so the
    range sampling pass does not count rows twice and no second scan is needed.
    """
    out = sorted_by(df, keys)
    obs = None
    if metrics:
        obs = Observation()
        out = out.observe(obs, *metrics)
    out.write.mode(mode).parquet(path)
    return obs.get if obs is not None else {}
