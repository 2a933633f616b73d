"""Add newly arrived CSV drops to a star without rebuilding it, one version for each file.

Every row carries the version that brought it, and a version is all rows of itself and of those it builds on,
so keeping every version costs no copies.  A load writes its rows into folders named ``load=N`` below each
table and its log last, in one file: its versions appear all at once or, if it is stopped, not at all.  A
stopped load is written again under the same number, replacing what it left.  Keys never change.

An earlier version can be made current again; later loads then build on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key
from starmart.plans import star
from starmart.plans.live_marts import KEYS, totals_table
from starmart.plans.marts import fact_totals
from starmart.plans.refresh import in_parallel
from starmart.schema import STORE_ATTRS, SUPPLIER_ATTRS
from starmart.session import fresh_folder
from starmart.sources.csv_drops import spread_for
from starmart.sources.csv_records import content_records, judged_files, typed_records
from starmart.sources.sinks import write_append, write_overwrite
from starmart.sources.tables import read_table, table_if_any, table_path

LOG = "load_log"
REJECTED = "rejected_files"
RESTORED = "restored_versions"
TABLES = ["fact_sales", "dim_date", "dim_customers", "dim_pets", "dim_sellers", "dim_products", "dim_stores", "dim_suppliers"]
#: Sale ids keep the record's number within its file in the low bits.
RECORD_BITS = 40

#: Log column, dimension, its key columns and the staging columns that they come from.
ENTITIES = [
    ("new_dates", "dim_date", ["full_date"], ["sale_date"]),
    ("new_customers", "dim_customers", ["customer_id"], ["sale_customer_id"]),
    ("new_sellers", "dim_sellers", ["seller_id"], ["sale_seller_id"]),
    ("new_products", "dim_products", ["product_id"], ["sale_product_id"]),
    ("new_stores", "dim_stores", STORE_ATTRS, STORE_ATTRS),
    ("new_suppliers", "dim_suppliers", SUPPLIER_ATTRS, SUPPLIER_ATTRS),
]
_BUILDERS = {
    "dim_date": star.build_dim_date, "dim_customers": star.build_dim_customers,
    "dim_sellers": star.build_dim_sellers, "dim_products": star.build_dim_products,
}
_NUMBERED = {"dim_stores": "store_id", "dim_suppliers": "supplier_id"}


class History:
    """The versions of the star under ``folder``: one for each accepted file, from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        #: One row per version: the file that made it, what it added and the ranges of versions it consists of.
        self.log = table_if_any(spark, folder, LOG)
        self.loads, self.highest = self.log.agg(F.max("load"), F.max("version")).first() if self.log else (0, 0)
        restored = table_if_any(spark, folder, RESTORED)
        last = restored.orderBy(F.desc("number")).first() if restored else None
        self.restored = last.number if last else 0
        self.current = last.version if last and last.highest == self.highest else self.highest

    def ranges(self, version: int | None = None) -> list[tuple[int, int]]:
        """The first and last of each run of versions whose rows make up ``version``, the current one by default."""
        version = self.current if version is None else version
        if not version:
            return []
        found = self.log.filter(F.col("version") == version).select("consists_of").first()
        if found is None:
            raise ValueError(f"there is no version {version}")
        return [(run["first"], run["last"]) for run in found[0]]

    def _in(self, version: int | None) -> F.Column:
        runs = [F.col("version").between(first, last) for first, last in self.ranges(version)]
        return reduce(F.Column.__or__, runs, F.lit(False)) if runs else F.lit(False)

    def files(self, version: int | None = None) -> DataFrame:
        """The log of the files that are part of a version."""
        return self.log.filter(self._in(version))

    def table(self, name: str, version: int | None = None, keep_version: bool = False) -> DataFrame:
        """A star table as it was in a version, if asked with the version that brought each row."""
        rows = read_table(self.spark, self.folder, name).filter(self._in(version)).drop("load")
        return rows if keep_version else rows.drop("version")

    def restore(self, version: int) -> None:
        """Make ``version`` current again; the files of later ones count as not loaded."""
        self.ranges(version)
        row = self.spark.createDataFrame([(self.restored + 1, self.highest, version)], "number int, highest int, version int")
        write_append(row.coalesce(1), table_path(self.folder, RESTORED))

    def row_counts(self) -> DataFrame:
        """Rows of every star table in every version: ``version``, ``file_name``, ``table_name``, ``row_count``."""
        added = reduce(DataFrame.union, [
            read_table(self.spark, self.folder, name).groupBy("version").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "version", "rows") for name in TABLES])
        tables = self.spark.createDataFrame([(name,) for name in TABLES], "table_name string")
        grid = self.log.select("version").join(F.broadcast(tables)).join(added, ["table_name", "version"], "left")
        until = Window.partitionBy("table_name").orderBy("version")
        total = grid.select("table_name", "version", F.sum(F.coalesce("rows", F.lit(0))).over(until).alias("total"))
        runs = self.log.select("version", "file_name", F.explode("consists_of").alias("run"))
        ends = total.select("table_name", F.col("version").alias("last"), F.col("total").alias("until_last"))
        starts = total.select("table_name", (F.col("version") + 1).alias("first"), F.col("total").alias("before_first"))
        summed = (runs.select("version", "file_name", "run.*").join(ends, "last")
                  .join(starts, ["table_name", "first"], "left"))
        rows = F.sum(F.col("until_last") - F.coalesce("before_first", F.lit(0))).cast("long")
        return summed.groupBy("version", "file_name", "table_name").agg(rows.alias("row_count"))


def _key(columns: list[str]) -> F.Column:
    """Several columns as one value in which NULL equals NULL."""
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)]).alias("_key")


def load_new_files(spark: SparkSession, files: DataFrame, folder: str) -> History:
    """Load those of ``files`` (file_name, arrived_at, content) that the current version lacks.

    Accepted files add one fact row per record and the dimension rows that the star under ``folder`` lacks,
    with the attributes that their first file gives them; each makes a version, in order of arrival.
    Rejected ones are reported with the reason and tried again when they come again.
    """
    history = History(spark, folder)
    load = history.loads + 1

    def write(rows: DataFrame, name: str) -> None:
        write_overwrite(rows, f"{table_path(folder, name)}/load={load}")

    fresh = files.join(history.files().select("file_name"), "file_name", "left_anti") if history.log else files
    spread = spread_for(files)
    work = fresh_folder(spark, "load")
    write_overwrite(typed_records(content_records(fresh.repartition(spread) if spread else fresh)), f"{work}/typed")
    typed = spark.read.parquet(f"{work}/typed")
    write_overwrite(judged_files(fresh.select("file_name"), typed), f"{work}/files")
    judged = spark.read.parquet(f"{work}/files")
    write(judged.filter("NOT accepted").drop("accepted"), REJECTED)
    accepted = fresh.select("file_name", "arrived_at").join(judged.filter("accepted").drop("accepted", "problem"), "file_name")
    if history.log and accepted.isEmpty():
        return history

    numbers = dense_key(accepted, ["arrived_at", "file_name", "records"], "_rank").select(
        "file_name", (F.col("_rank") + history.highest).cast("int").alias("version"), F.col("records").alias("fact_rows"))
    staged = typed.join(numbers.select("file_name", "version"), "file_name")

    def add(counted: str, table: str, key: list[str], source: list[str]) -> DataFrame:
        """Write the rows that a dimension lacks; returns how many each version adds."""
        added = staged.groupBy(_key(source)).agg(F.min("version").alias("version"))
        if history.log:
            added = added.join(history.table(table).select(_key(key)), "_key", "left_anti")
        write_overwrite(added, f"{work}/{counted}")
        added = spark.read.parquet(f"{work}/{counted}")
        if table in _NUMBERED:
            number = _NUMBERED[table]
            tuples = added.select(*[F.col(f"_key.k{i}").alias(a) for i, a in enumerate(key)])
            highest = read_table(spark, folder, table).agg(F.max(number)).first()[0] if history.log else 0
            built = {table: dense_key(tuples, key, number).withColumn(number, F.col(number) + (highest or 0))}
        else:
            first_rows = staged.withColumn("_key", _key(source)).join(added, ["_key", "version"], "left_semi")
            built = {table: _BUILDERS[table](first_rows)}
            if table == "dim_customers":
                built["dim_pets"] = star.build_dim_pets(first_rows)
        for name, rows in built.items():
            write(rows.withColumn("_key", _key(key)).join(added, "_key").drop("_key"), name)
        return added.groupBy("version").agg(F.count(F.lit(1)).alias(counted))

    counts = in_parallel({entity[0]: (lambda entity=entity: add(*entity)) for entity in ENTITIES})
    entries = reduce(lambda log, added: log.join(added, "version", "left"), counts.values(), numbers)

    stores, suppliers = (
        history.table(table).union(_added(spark, folder, table, load)) if history.log else _added(spark, folder, table, load)
        for table in _NUMBERED)
    sale_id = F.shiftleft(F.col("version").cast("long"), RECORD_BITS).bitwiseOR(F.col("record_number").cast("long"))
    facts = star.build_fact_sales(staged, stores, suppliers, sale_id)
    write(facts.withColumn("version", F.shiftright("sale_id", RECORD_BITS).cast("int")), "fact_sales")
    written = spark.read.parquet(f"{table_path(folder, 'fact_sales')}/load={load}")
    in_parallel({key: (lambda key=key: write(fact_totals(written, key, "version"), totals_table(key))) for key in KEYS})

    def run(first, last):
        return F.struct(F.lit(first).cast("int").alias("first"), last.cast("int").alias("last"))

    base = history.ranges()
    # The new versions continue the last run of the current one, unless it was restored from further back.
    start = base.pop()[0] if base and base[-1][1] == history.highest else history.highest + 1
    earlier = [run(first, F.lit(last)) for first, last in base]
    entries = entries.fillna(0).withColumn("consists_of", F.array(*earlier, run(start, F.col("version"))))
    write(entries.coalesce(1), LOG)
    return History(spark, folder)


def _added(spark: SparkSession, folder: str, table: str, load: int) -> DataFrame:
    return spark.read.parquet(f"{table_path(folder, table)}/load={load}").drop("version")
