"""Surrogate keys computed in parallel.

``dense_key`` gives each distinct tuple its dense rank (1, 2, 3 without gaps)
in ascending order, NULLs first, without the single-partition exchange that a
global ``dense_rank()`` window needs:

1. the distinct tuples are range-partitioned and sorted within partitions;
2. each row gets its position inside its partition;
3. the result is written as a table, so the sampled range boundaries stay fixed
   and Spark knows how small it is when it plans joins with it;
4. the row count of every partition is collected (one number per partition)
   and turned into running offsets;
5. key = offset of the partition + position + 1.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_folder
from starmart.sources.sinks import write_overwrite

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_ROW_BITS = 40  # sale ids keep the row's index within its file in the low 40 bits


def dense_key(df: DataFrame, cols: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Distinct ``cols`` tuples of ``df`` with their dense rank in column ``name``.

    Tuples compare column by column, NULL before any value and equal to NULL,
    strings by code point.  The output has ``name`` first, then ``cols``.
    ``partitions`` fixes the number of range partitions; by default adaptive
    execution chooses it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "ranked-tuples")
    order = [F.col(c).asc_nulls_first() for c in cols]
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the distinct tuples' actual volume instead of the shuffle default.
    by_range = [partitions, *order] if partitions else order
    ranged = (
        df.select(*cols)
        .distinct()
        .repartitionByRange(*by_range)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    write_overwrite(ranged, path)
    ranged = spark.read.parquet(path)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = {
        r["_part"]: r["_n"]
        for r in ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    }
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          (part + 1).cast("int"))
    return ranged.select((offset + local + 1).cast("long").alias(name), *cols)


def with_sale_ids(df: DataFrame, name: str = "sale_id") -> DataFrame:
    """Add a unique, never-NULL 64-bit id to every row.

    Over a Parquet scan the id is ``rank of the file << 40 | row index in the
    file``: it depends only on the input files, not on how they are split into
    tasks, so a rerun or a retried task on any cluster gives every row the
    same id.  The files are ranked by path with ``dense_key``; the rank table
    has one row per input file.  The 40 low bits hold up to 10^12 rows per
    file and the rest up to 8 million files.  Other inputs fall back to
    ``monotonically_increasing_id``, which is unique but tied to the partitioning.
    """
    files_read = df.inputFiles()
    if not files_read:
        return df.withColumn(name, F.monotonically_increasing_id())
    try:
        tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    except AnalysisException:  # a file format without row positions
        return df.withColumn(name, F.monotonically_increasing_id())
    if len(files_read) == 1:  # one file: its rank is 1 and the id is the row index
        return tagged.withColumn(name, F.col("_row")).drop("_file", "_row")
    files = dense_key(df.select(F.col("_metadata.file_path").alias("_file")), ["_file"], "_file_rank")
    ided = tagged.join(files, "_file").withColumn(
        name, F.shiftleft(F.col("_file_rank") - 1, _ROW_BITS).bitwiseOR(F.col("_row")))
    return ided.drop("_file", "_row", "_file_rank")
