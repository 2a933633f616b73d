"""CSV drops record by record: a file of any size is read, typed and judged by many tasks.

Records come from files stored as one text value each (``content_records``) or straight from a folder
(``folder_records``).  Folder files are cut into ranges that tasks read line by line.  A line ends a record
only outside quotes, which a range cannot see by itself, so a first pass counts the quotes of every range:
the parity before a range tells whether it starts inside a quoted field.  A record that runs over the end
of its range is put together from the pieces on both sides.

Every record is typed once.  Whether a file is accepted is an aggregation over its records, so no task ever
holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.csv_fields import field_text, raw_fields, records, strip_bom, typed_value, well_formed
from starmart.schema import STAGING_COLUMNS

Columns = list[tuple[str, str]]

UNBALANCED = "text outside the records (unbalanced quote)"


def _quotes(text: str) -> F.Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit('"'), F.lit("")))


def content_records(files: DataFrame) -> DataFrame:
    """Records after the header of (file_name, content) rows, with their ``record_number`` from 1.

    A file whose quotes do not pair up has a record without text besides those that can be read.
    """
    text = files.select("file_name", strip_bom(F.col("content")).alias("text"))
    each = text.select("file_name", F.posexplode(records(F.col("text"))).alias("record_number", "record"))
    unpaired = text.filter(_quotes("text") % 2 == 1).select("file_name", F.lit(None).cast("int"), F.lit(None).cast("string"))
    return each.filter("record_number > 0").union(unpaired)


def folder_names(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """The files of a folder that match ``glob``, without reading them; Spark lists no file of zero bytes."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return found.select(F.element_at(F.split("path", "/"), -1).alias("file_name"))


def folder_records(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """As ``content_records`` for the files of a folder, each read by as many tasks as its size asks for."""
    lines = (
        spark.read.text(path, lineSep="\n", pathGlobFilter=glob)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("range"), F.col("value").alias("text"))
        .withColumn("quotes", _quotes("text") % 2)
    )
    in_file = Window.partitionBy("file_name").orderBy("range")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file_name", "range").agg(F.sum("quotes").alias("quotes")).select(
        "file_name", "range",
        F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"),
        (F.sum("quotes").over(Window.partitionBy("file_name")) % 2 == 1).alias("unpaired"),
    )

    # A record starts with each line before which quotes pair up.  Lines of a file whose quotes do not are
    # taken one by one: it is rejected, and its last record could be most of the file.
    in_range = Window.partitionBy("file_name", "range").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = lines.withColumn("line", F.monotonically_increasing_id()).join(ranges, ["file_name", "range"])
    started = numbered.withColumn("starts", (F.col("unpaired") | ((before + F.col("quotes_before")) % 2 == 0)).cast("int"))
    placed = started.withColumn("place", F.sum("starts").over(in_range))
    pieces = _joined(placed, ["file_name", "range", "place"], "line", F.max("unpaired").alias("unpaired"))

    # Place 0 holds lines that continue a record of an earlier range; it can only be the last of one.
    last = F.col("place") == F.max("place").over(Window.partitionBy("file_name", "range"))
    marked = pieces.withColumn("at_edge", last | (F.col("place") == 0))
    edges = marked.filter("at_edge").withColumn(
        "owner", F.max(F.when(F.col("place") > 0, F.struct("range", "place"))).over(
            Window.partitionBy("file_name").orderBy("range", "place")))
    whole = _joined(edges.withColumn("piece", F.struct("range", "place")).drop("range", "place"), ["file_name", "owner"], "piece",
                    F.max("unpaired").alias("unpaired"))
    columns = ["file_name", "range", "place", "text", "unpaired"]
    every = marked.filter(~F.col("at_edge")).select(*columns).union(whole.select("file_name", "owner.*", "text", "unpaired"))

    counts = pieces.groupBy("file_name", "range").agg(F.max("place").alias("records")).select(
        "file_name", "range", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before"))
    found = every.join(counts, ["file_name", "range"]).select(
        "file_name",
        (F.col("records_before") + F.col("place") - 1).cast("int").alias("record_number"),
        F.regexp_replace("text", "\r$", "").alias("record"),
    )
    unpaired = ranges.filter("unpaired").select("file_name", F.lit(None).cast("int"), F.lit(None).cast("string")).distinct()
    return found.filter("record_number > 0").union(unpaired)


def _joined(pieces: DataFrame, keys: list[str], order: str, *others: F.Column) -> DataFrame:
    """The texts of each key put together in order, with the line ends between them."""
    in_order = F.array_sort(F.collect_list(F.struct(order, "text")))
    return pieces.groupBy(*keys).agg(F.array_join(in_order["text"], "\n").alias("text"), *others)


def typed_records(found: DataFrame, columns: Columns = STAGING_COLUMNS) -> DataFrame:
    """Each record with its values typed by position, and in ``problem`` what is wrong with it, if anything."""
    split = found.withColumn("fields", raw_fields(F.col("record")))
    whole = (F.size("fields") == len(columns)) & well_formed(F.col("record"), F.col("fields"))
    texts = split.select(
        "file_name", "record_number",
        F.when(F.col("record").isNull(), F.lit(UNBALANCED))
        .when(F.size("fields") != len(columns), F.format_string("%d fields instead of %d", F.size("fields"), F.lit(len(columns))))
        .when(~whole, F.lit("misplaced quote")).alias("_broken"),
        *[field_text(F.try_element_at("fields", F.lit(i + 1))).alias(name) for i, (name, _) in enumerate(columns)],
    )
    typed = texts.select(
        "file_name", "record_number", "_broken",
        *[F.struct(typed_value(F.col(name), kind).alias("value"), F.col(name).isNotNull().alias("given")).alias(name)
          if kind != "string" else F.col(name) for name, kind in columns],
    )
    wrong = [F.when(F.col(f"{name}.given") & F.col(f"{name}.value").isNull(), F.lit(f"invalid {name}"))
             for name, kind in columns if kind != "string"]
    return typed.select(
        "file_name", "record_number", F.coalesce("_broken", *wrong).alias("problem"),
        *[F.col(name if kind == "string" else f"{name}.value").alias(name) for name, kind in columns],
    )


def judged_files(names: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file: its ``records``, whether it is ``accepted`` and the first ``problem`` if it is not."""
    first = F.min(F.when(F.col("problem").isNotNull(), F.struct(F.coalesce("record_number", F.lit(2**31 - 1)).alias("at"), "problem")))
    judged = typed.groupBy("file_name").agg(F.count("record_number").alias("records"), first.alias("first"))
    at_record = F.concat(F.lit("record "), F.col("first.at").cast("string"), F.lit(": "), F.col("first.problem"))
    return names.join(judged, "file_name", "left").select(
        "file_name",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.col("first").isNull().alias("accepted"),
        F.when(F.col("first.problem") == UNBALANCED, F.lit(UNBALANCED)).otherwise(at_record).alias("problem"),
    )
