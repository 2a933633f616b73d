"""Streams survive a stop and restart and end where the batch jobs end."""

import os

from pyspark.sql import functions as F

from starmart import queries as q
from starmart.sources import csv_drops
from starmart.streaming import sales_time, staging_files
from tests.test_csv import FILES


def test_sales_time_stream_restart(spark, sf001, scratch):
    staging = q.staging(spark, sf001)
    # The staging rows arrive as three files: the stream is stopped after the
    # first and restarted on the same checkpoint for the rest.
    parts = staging.withColumn("_part", F.abs(F.hash("id", "sale_date", "sale_customer_id")) % 3)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(3):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{scratch}/part{i}")
        os.makedirs(src, exist_ok=True)
        for name in os.listdir(f"{scratch}/part{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{scratch}/part{i}/{name}", f"{src}/p{i}-{name}")
        query = sales_time.start_sales_time_stream(
            sales_time.staging_stream(spark, src, max_files_per_trigger=1), out, ckpt)
        query.awaitTermination()
    got = sorted(map(tuple, sales_time.read_summary(spark, out).collect()), key=repr)
    exp = sorted(map(tuple, sales_time.monthly_sales_summary(staging).collect()), key=repr)
    assert got == exp
    # Every micro-batch published a complete version; the newest one is read.
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3


def test_sales_time_stream_keeps_state_partitions_apart(spark, sf0001, scratch):
    """One task never updates the state of several partitions, whose memory would add up."""
    rows = sales_time.staging_stream(spark, f"{sf0001}/mock_data.parque[t]")
    query = sales_time.start_sales_time_stream(rows, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [tracker.getStageInfo(stage).numTasks for stage in stages]


def test_staging_file_stream_restart(spark, scratch):
    landing, staging, report, ckpt = (f"{scratch}/{x}" for x in ("landing", "staging", "report", "ckpt"))
    os.makedirs(landing)
    names = sorted(FILES)
    for batch in (names[:4], names[4:]):
        for n in batch:
            with open(f"{landing}/{n}", "w", encoding="utf-8") as fh:
                fh.write(FILES[n][0])
        query = staging_files.start_staging_file_stream(
            staging_files.drop_file_stream(spark, landing, max_files_per_trigger=2), staging, report, ckpt)
        query.awaitTermination()
    got = sorted(map(repr, map(tuple, staging_files.read_streamed_staging(spark, staging).collect())))
    files = spark.createDataFrame([(n, FILES[n][0]) for n in names], "file_name string, content string")
    rows, verdicts = csv_drops.load_drop_files(files)
    assert got == sorted(map(repr, map(tuple, rows.collect())))
    rejected = sorted(r.file_name for r in staging_files.read_rejected_files(spark, report).collect())
    assert rejected == sorted(r.file_name for r in verdicts.collect() if not r.accepted)


def test_drop_files_load_in_arrival_order_whatever_their_age(spark, scratch):
    landing, staging, report, ckpt = (f"{scratch}/{x}" for x in ("landing", "staging", "report", "ckpt"))
    os.makedirs(landing)
    day = 86_400
    # The last file arrives after a restart but is dated ten days before the newest one read.
    runs = [{"c.csv": 20 * day, "a =b.csv": 21 * day, "b.csv": 22 * day}, {"late.csv": 12 * day}]
    for files in runs:
        for name, age in files.items():
            with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
                fh.write(FILES["good.csv"][0])
            os.utime(f"{landing}/{name}", (1_700_000_000 + age, 1_700_000_000 + age))
        staging_files.start_staging_file_stream(
            staging_files.drop_file_stream(spark, landing, max_files_per_trigger=1), staging, report, ckpt).awaitTermination()
    order = [r.file_name for r in spark.read.parquet(report).orderBy("batch_id").collect()]
    assert [name.replace("%20", " ").replace("%3D", "=") for name in order] == ["c.csv", "a =b.csv", "b.csv", "late.csv"]


def test_registered_streams_read_tables_of_part_files(spark, sf0001, scratch):
    for name in ("mock_data", "mock_csv"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (q.sales_time_stream, q.staging_file_stream):
        assert sorted(map(repr, query(spark, scratch).collect())) == sorted(map(repr, query(spark, sf0001).collect()))


def test_streams_chain(spark, sf0001, scratch):
    """The monthly summary can follow the staging table that the file stream appends to."""
    landing, staging, report = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/report"
    os.makedirs(landing)
    files = spark.read.parquet(f"{sf0001}/mock_csv.parquet").collect()
    for r in files:
        with open(f"{landing}/{r.file_name}", "w", encoding="utf-8") as fh:
            fh.write(r.content)
    staging_files.start_staging_file_stream(
        staging_files.drop_file_stream(spark, landing), staging, report, f"{scratch}/ckpt1").awaitTermination()
    rows = sales_time.staging_stream(spark, staging)
    sales_time.start_sales_time_stream(rows, f"{scratch}/summary", f"{scratch}/ckpt2").awaitTermination()
    got = sorted(map(tuple, sales_time.read_summary(spark, f"{scratch}/summary").collect()), key=repr)
    loaded = staging_files.read_streamed_staging(spark, staging)
    assert loaded.count() > 0
    assert got == sorted(map(tuple, sales_time.monthly_sales_summary(loaded).collect()), key=repr)
