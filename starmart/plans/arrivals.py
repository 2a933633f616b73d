"""Which numbered drop files never arrived, came late or were rejected.

A file's number is the last run of digits in its name and its series the name without it, so
``batch_007.csv`` is number 7 of ``batch_#.csv``.  Each series is expected to have every number from 0 to
its highest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longer runs of digits do not fit a number.
MOST_DIGITS = 18


def file_arrivals(files: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per file, and one per unbroken range of numbers without a file.

    ``files`` has ``file_name`` and ``arrived_at``, ``judged`` has ``file_name`` and ``accepted``.
    ``overtaken_by`` counts the files of the series with a higher number that arrived earlier, for missing
    ones all with a higher number.  A file without a usable number belongs to no series.
    """
    digits = F.regexp_extract("file_name", r"([0-9]+)[^0-9]*\z", 1)
    usable = F.length(digits).between(1, MOST_DIGITS)
    numbered = files.select(
        "file_name", "arrived_at",
        F.when(usable, F.regexp_replace("file_name", r"[0-9]+([^0-9]*)\z", "#$1")).alias("series"),
        F.when(usable, digits.cast("long")).alias("number"),
    )
    status = F.when(F.col("accepted"), "loaded").otherwise("rejected")
    listed = (
        numbered.join(judged.select("file_name", status.alias("status")), "file_name")
        .join(_overtaken(numbered.filter("series IS NOT NULL")), "file_name", "left")
        .select("series", F.col("number").alias("first_number"), F.col("number").alias("last_number"), "file_name", "status",
                F.coalesce("overtaken_by", F.lit(0)).cast("long").alias("overtaken_by"))
    )
    return listed.union(_missing(numbered.filter("series IS NOT NULL")))


def _overtaken(numbered: DataFrame) -> DataFrame:
    """Per file, how many of its series with a higher number arrived earlier, without comparing all pairs.

    Of two places in the order of arrival, the earlier has a 0 and the later a 1 in the highest bit in which
    they differ.  So for each bit, files are grouped by the bits above it, and a file with a 1 counts those
    with a 0 and a higher number.
    """
    by_arrival = Window.partitionBy("series").orderBy("arrived_at")
    ranked = numbered.withColumn("place", F.rank().over(by_arrival) - 1)
    bits = F.length(F.bin(F.max("place").over(Window.partitionBy("series"))))
    each = ranked.withColumn("bits", bits).select(
        "series", "number", "file_name", "place", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)).alias("bit"))
    later = F.expr("shiftright(place, bit) & 1")
    alike = each.withColumn("above", F.expr("shiftright(place, bit + 1)")).withColumn("later", later)
    higher = Window.partitionBy("series", "bit", "above").orderBy(F.desc("number")).rangeBetween(Window.unboundedPreceding, -1)
    counted = alike.withColumn("earlier", F.coalesce(F.sum(1 - F.col("later")).over(higher), F.lit(0)))
    return counted.groupBy("file_name").agg(F.sum(F.col("later") * F.col("earlier")).alias("overtaken_by"))


def _missing(numbered: DataFrame) -> DataFrame:
    """The ranges of numbers between those of a series' files."""
    counts = numbered.groupBy("series", "number").agg(F.count(F.lit(1)).alias("files"))
    upwards = Window.partitionBy("series").orderBy("number")
    downwards = Window.partitionBy("series").orderBy(F.desc("number"))
    gaps = counts.select(
        "series",
        (F.lag("number", 1, -1).over(upwards) + 1).alias("first_number"),
        (F.col("number") - 1).alias("last_number"),
        F.sum("files").over(downwards).alias("overtaken_by"),
    )
    return gaps.filter("first_number <= last_number").select(
        "series", "first_number", "last_number", F.lit(None).cast("string").alias("file_name"), F.lit("missing").alias("status"), "overtaken_by")
