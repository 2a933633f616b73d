"""Read warehouse tables stored as Parquet, typed as the warehouse declares them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import STAGING_COLUMNS, spark_type


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives under ``folder`` (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path under which a stream finds table ``name``, be it one file or a folder of part files.

    Streams refuse the path of a single file but accept a pattern that only that path matches.
    """
    return table_path(folder, name)[:-1] + "[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_if_any(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table ``name``, or None if nothing was ever written to it."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(spark_type(k)).alias(n) for n, k in columns])


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The 50-column staging table at ``path``, typed as declared."""
    return conform(spark.read.parquet(path), STAGING_COLUMNS)


class StarTables:
    """Lazy handles on the star tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("fact_", "dim_")):
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
