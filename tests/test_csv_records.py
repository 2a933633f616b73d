"""Drop files read record by record, also in many ranges, against the loader that reads them whole."""

import os
import tempfile

import pytest

from starmart.plans import refresh
from starmart.schema import STAGING_NAMES
from starmart.sources import csv_drops, csv_records
from starmart.sources.tables import table_path
from tests.test_csv import FILES, HEADER, record


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _written(contents):
    folder = tempfile.mkdtemp(prefix="starmart-drops-")
    for name, content in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(content)
    return folder


def _whole(spark, contents):
    """Rows, verdicts and reasons from the loader that holds each file in one row."""
    files = spark.createDataFrame(list(contents.items()), "file_name string, content string")
    parsed = csv_drops.parse_drop_files(files)
    reasons = {r.file_name: r.problem for r in csv_drops.rejection_report(parsed).collect()}
    return _rows(csv_drops.staging_rows(parsed)), {r.file_name: (r.accepted, reasons[r.file_name]) for r in parsed.collect()}


@pytest.fixture()
def small_ranges(spark):
    """Files are cut every few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


# Made-up drops: fields over many lines, quotes next to line ends, a header alone.
LONG_FIELD = "\n".join([
    HEADER, record(id="1", product_description='"' + "line, with ""quotes""\n".replace('"', '""') * 60 + '"'), record(id="2"),
    *(record(id=str(i), customer_first_name='"a\n"', supplier_country='"\n""\n"') for i in range(3, 40)), ""])
EXTRA = {"long_field.csv": LONG_FIELD, "header.csv": HEADER, "no_end.csv": HEADER + "\n" + record(id="5"),
         "unpaired.csv": HEADER + "\n" + record(id="1") + "\n" + record(id="2", customer_first_name='"open') + "\n" + record(id="3") + "\n"}


def test_ranges_give_the_same_rows_and_verdicts(spark, small_ranges, scratch):
    contents = {name: content for name, (content, _, _) in FILES.items()} | EXTRA
    rows, verdicts = _whole(spark, contents)
    folder = _written(contents)
    lines = spark.read.text(folder, lineSep="\n")
    assert lines.rdd.getNumPartitions() > 3 * len(contents)
    n_rows, n_rejected = refresh.load_folder(spark, folder, scratch)
    assert _rows(spark.read.parquet(table_path(scratch, "mock_data")).select(*STAGING_NAMES)) == rows and n_rows == len(rows)
    report = {r.file_name: r for r in spark.read.parquet(table_path(scratch, "file_report")).collect()}
    assert {name: r.accepted for name, r in report.items()} == {name: accepted for name, (accepted, _) in verdicts.items()}
    assert report["long_field.csv"].records == 39 and report["header.csv"].records == 0
    reasons = {r.file_name: r.problem for r in spark.read.parquet(table_path(scratch, refresh.REJECTS_TABLE)).collect()}
    expected = {name: reason for name, (accepted, reason) in verdicts.items() if not accepted}
    assert n_rejected == len(expected) and reasons.keys() == expected.keys()
    assert {n: r for n, r in reasons.items() if n != "unpaired.csv"} == {n: r for n, r in expected.items() if n != "unpaired.csv"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_drops(spark, data_root, scratch, scale):
    """Stored contents and files in ranges of 64 KB both load as whole files do."""
    files = spark.read.parquet(f"{data_root}/{scale}/mock_csv.parquet")
    contents = {r.file_name: r.content for r in files.collect()}
    rows, verdicts = _whole(spark, contents)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        refresh.load_folder(spark, _written(contents), f"{scratch}/ranges")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    refresh.load_staging(spark, files, f"{scratch}/contents")
    for way in ("ranges", "contents"):
        assert _rows(spark.read.parquet(table_path(f"{scratch}/{way}", "mock_data"))) == rows
        rejected = {r.file_name: r.problem for r in spark.read.parquet(table_path(f"{scratch}/{way}", refresh.REJECTS_TABLE)).collect()}
        assert rejected == {name: reason for name, (accepted, reason) in verdicts.items() if not accepted}


def test_names_of_empty_folder(spark, scratch):
    assert csv_records.folder_names(spark, _written({"a.txt": "x"})).count() == 0
