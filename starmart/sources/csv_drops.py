"""Raw CSV drop files → typed staging rows.

A drop file holds a header line and up to a period's worth of sale records
in the 50-column staging order.  A file is accepted only when every record
has 50 fields and every value is valid for its column; otherwise the whole
file is rejected and contributes no rows.

Each file is one row (``file_name``, ``content``), so the accept/reject
decision is made inside that row with ``forall`` over its own records: no
shuffle and no join is needed to drop a bad file, and files are spread over
tasks like any other rows.  Only accepted files are exploded into records,
whose fields are typed with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.csv_fields import (
    field_text,
    field_valid,
    only_records,
    raw_fields,
    records,
    strip_bom,
    typed_value,
    well_formed,
)
from starmart.schema import STAGING_COLUMNS

Columns = list[tuple[str, str]]


def read_drop_folder(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Drop files under ``path`` matching ``glob`` as (file_name, content) rows, one per file.

    A missing numbered file simply is not listed; no match gives an empty table.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def spread_for(files: DataFrame) -> int | None:
    """How many partitions to deal files over: the cluster's cores when the input has fewer splits.

    Parsing a file is the expensive step and each file is one row, so a
    few splits holding many files would leave most cores idle.  Inputs
    already split at least that finely are left as they are, sparing a
    shuffle of the raw text.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return cores if files.rdd.getNumPartitions() < cores else None


def _field(fields, i: int):
    return F.try_element_at(fields, F.lit(i + 1))


def _record_check(columns: Columns):
    def ok(p) -> F.Column:
        valid = (F.size(p["f"]) == len(columns)) & well_formed(p["rec"], p["f"])
        for i, (_, kind) in enumerate(columns):
            if kind != "string":
                valid = valid & field_valid(_field(p["f"], i), kind)
        return valid

    return ok


def _record_problem(columns: Columns):
    """What is wrong with one record: its field count, its quoting or its first invalid column."""

    def problem(p) -> F.Column:
        bad_columns = F.filter(
            F.array(*[F.when(~field_valid(_field(p["f"], i), kind), F.lit(name))
                      for i, (name, kind) in enumerate(columns) if kind != "string"]),
            lambda c: c.isNotNull())
        return (F.when(F.size(p["f"]) != len(columns),
                       F.format_string("%d fields instead of %d", F.size(p["f"]), F.lit(len(columns))))
                .when(~well_formed(p["rec"], p["f"]), F.lit("misplaced quote"))
                .otherwise(F.concat(F.lit("invalid "), F.element_at(bad_columns, 1))))

    return problem


def parse_drop_files(files: DataFrame, spread: int | None = None, columns: Columns = STAGING_COLUMNS) -> DataFrame:
    """Tokenize and validate each file against ``columns`` (name, kind), by position.

    Returns ``file_name``, ``records`` (records after the header), ``accepted``,
    ``_records`` (each record with its raw fields) and ``_clean`` (nothing but
    records in the text), plus the input's other columns.  ``spread`` first deals the files round-robin over that
    many partitions, for inputs that pack many large files into few splits.
    """
    staged = _tokenized(files, spread)
    return (
        staged.withColumn("records", F.size("_records").cast("long"))
        .withColumn("_clean", only_records(F.col("_text")))
        .withColumn("accepted", F.col("_clean") & F.forall("_records", _record_check(columns)))
        .drop("_text")
    )


def _tokenized(files: DataFrame, spread: int | None) -> DataFrame:
    if spread:
        files = files.repartition(spread)
    text = strip_bom(F.col("content"))
    staged = files.withColumn("_text", text).withColumn(
        "_parsed", F.transform(records(F.col("_text")), lambda r: F.struct(r.alias("rec"), raw_fields(r).alias("f"))))
    body = F.slice(F.col("_parsed"), 2, F.greatest(F.size("_parsed") - 1, F.lit(0)))
    return staged.withColumn("_records", body).drop("_parsed")


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: how many records it holds and whether the load accepts it."""
    return parsed.select("file_name", "records", "accepted")


def rejection_report(parsed: DataFrame, columns: Columns = STAGING_COLUMNS) -> DataFrame:
    """Why each file is rejected: the first bad record and what is wrong with it.

    ``problem`` is NULL for an accepted file.  Pass only rejected files where
    possible: each is then validated once, to find its first bad record.  Do
    not filter on ``problem`` afterwards: Spark would push that filter below
    the projections and repeat the search inside every use of the bad record.
    """
    check = _record_check(columns)
    # The first bad record is found once per file and kept as a column, so the
    # reason below inspects that one record instead of the whole file again.
    located = (parsed.withColumn("_first_bad", F.array_position(F.transform("_records", lambda p: ~check(p)), True))
               .withColumn("_bad", F.when(F.col("_first_bad") > 0,
                                          F.element_at("_records", F.col("_first_bad").cast("int")))))
    reason = (F.when(F.col("_first_bad") > 0,
                     F.concat(F.lit("record "), F.col("_first_bad").cast("string"), F.lit(": "),
                              _record_problem(columns)(F.col("_bad"))))
              .when(~F.col("_clean"), F.lit("text outside the records (unbalanced quote)")))
    return located.select("file_name", "records", reason.alias("problem"))


def invalid_values(parsed: DataFrame, columns: Columns = STAGING_COLUMNS) -> DataFrame:
    """Every fault for which a file is rejected: ``file_name``, ``record_number``, ``column_name``, ``value``.

    A value that its column does not take is named with its text.  A record with a wrong number of fields
    or a misplaced quote is one fault without column and value, as is text outside the records, which
    counts as the record after the last.  Faults are found inside each file's row and only they leave it.
    """
    def fault(number, name=None, value=None):
        return F.struct(number.cast("long").alias("record_number"), F.lit(name).cast("string").alias("column_name"),
                        (F.lit(None) if value is None else value).cast("string").alias("value"))

    def faults(p, i):
        values = [F.when(~field_valid(_field(p["f"], at), kind), fault(i + 1, name, field_text(_field(p["f"], at))))
                  for at, (name, kind) in enumerate(columns) if kind != "string"]
        whole = (F.size(p["f"]) == len(columns)) & well_formed(p["rec"], p["f"])
        return F.when(whole, F.array_compact(F.array(*values))).otherwise(F.array(fault(i + 1)))

    outside = F.when(F.col("_clean"), F.array()).otherwise(F.array(fault(F.col("records") + 1)))
    found = F.when(~F.col("accepted"), F.concat(F.flatten(F.transform("_records", faults)), outside))
    # The outer form keeps Spark from deriving a filter that would look for all faults twice.
    each = parsed.select("file_name", F.explode_outer(found).alias("_fault")).filter(F.col("_fault").isNotNull())
    return each.select("file_name", "_fault.*")


def staging_rows(parsed: DataFrame, with_source: bool = False, columns: Columns = STAGING_COLUMNS) -> DataFrame:
    """Typed rows of the accepted files (the 50 staging columns by default); repeats stay repeated."""
    # A rejected file's records become NULL and yield no row.  The outer form
    # and the filter on the generated column keep Spark from inferring a
    # "non-empty" filter on the records and pushing it below the projection
    # (and below any repartition), which would tokenize each file twice.
    kept = F.when(F.col("accepted"), F.col("_records"))
    rec = (parsed.select("file_name", F.posexplode_outer(kept).alias("record_no", "_p"))
           .filter(F.col("_p").isNotNull()))
    # Unquote first, type second: two small projections compile and run
    # faster than one with every field's text repeated inside its conversion.
    source = [F.col("file_name").alias("source_file"), (F.col("record_no") + 1).alias("source_record")]
    texts = rec.select(*[field_text(_field(F.col("_p.f"), i)).alias(name) for i, (name, _) in enumerate(columns)],
                       *(source if with_source else []))
    extra = ["source_file", "source_record"] if with_source else []
    return texts.select(*[typed_value(F.col(name), kind).alias(name) for name, kind in columns], *extra)


def late_rows(parsed: DataFrame, date_column: str = "sale_date", columns: Columns = STAGING_COLUMNS) -> DataFrame:
    """Per accepted file: dated records, late records and the most months late.

    A record is late when its date lies at least one month before the dates
    of both the record just before it and the record just after it in the
    file; the first and last records have one neighbour and are never late.
    Comparing with both neighbours keeps one mistyped future date from
    marking its neighbours late.  The dates are compared inside each file's
    row, in record order, so no shuffle is needed.
    """
    at = [n for n, _ in columns].index(date_column)
    kind = dict(columns)[date_column]
    dates = F.transform("_records", lambda p: typed_value(field_text(_field(p["f"], at)), kind))

    def months_late(d, i):
        # Positions are 1-based: the record itself is at i + 1.  The first record has no previous one.
        prev = F.when(i > 0, F.try_element_at(F.col("_dates"), F.greatest(i, F.lit(1))))
        nxt = F.try_element_at(F.col("_dates"), i + 2)
        nearest = F.least(prev, nxt)
        late = prev.isNotNull() & nxt.isNotNull() & d.isNotNull() & (d <= F.add_months(nearest, -1))
        return F.when(late, F.floor(F.months_between(nearest, d)).cast("int"))

    flagged = (parsed.filter("accepted").withColumn("_dates", dates)
               .withColumn("_late", F.transform(F.col("_dates"), months_late)))
    return flagged.orderBy("file_name").select(
        "file_name",
        F.size(F.filter("_dates", lambda d: d.isNotNull())).cast("long").alias("dated_rows"),
        F.size(F.filter("_late", lambda m: m.isNotNull())).cast("long").alias("late_rows"),
        F.array_max("_late").alias("max_months_late"),
    )


def load_drop_files(
    files: DataFrame, spread: int | None = None, columns: Columns = STAGING_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and the per-file report for (file_name, content) rows."""
    parsed = parse_drop_files(files, spread, columns)
    return staging_rows(parsed, columns=columns), file_report(parsed)
