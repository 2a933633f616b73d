"""Arrival reports against a plain search over all pairs of files."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from starmart import queries
from starmart.plans.arrivals import file_arrivals


def report(files, accepted):
    """The report of (file_name, arrived_at) pairs."""
    series = defaultdict(list)
    rows = []
    for name, at in files:
        found = re.search(r"([0-9]+)([^0-9]*)\Z", name)
        if found and len(found[1]) <= 18:
            series[name[: found.start()] + "#" + found[2]].append((int(found[1]), name, at))
        else:
            rows.append((None, None, None, name, "loaded" if accepted[name] else "rejected", 0))
    for key, own in series.items():
        numbers = {n for n, _, _ in own}
        rows += [(key, n, n, name, "loaded" if accepted[name] else "rejected", sum(m > n and other < at for m, _, other in own))
                 for n, name, at in own]
        start = None
        for n in range(max(numbers) + 1):
            if n not in numbers and start is None:
                start = n
            if n in numbers and start is not None:
                rows.append((key, start, n - 1, None, "missing", sum(m >= n for m, _, _ in own)))
                start = None
    return sorted(rows, key=repr)


def test_equal_to_all_pairs(spark):
    draw = random.Random(6)
    day = dt.datetime(2024, 1, 1)
    # Made-up names: gaps, repeated numbers, several series, no number and too long a number.
    names = [f"{draw.choice(['a', 'b1_'])}{draw.choice(['', '00'])}{n}{draw.choice(['.csv', '.CSV'])}" for n in draw.choices(range(60), k=80)]
    names = [*dict.fromkeys(names), "none.csv", "x" + "1" * 19, "x" + "0" * 17 + "2", "9\n"]
    files = [(name, day + dt.timedelta(days=draw.randrange(40))) for name in names]
    accepted = {name: draw.random() < 0.8 for name in names}
    got = file_arrivals(spark.createDataFrame(files, "file_name string, arrived_at timestamp"),
                        spark.createDataFrame(list(accepted.items()), "file_name string, accepted boolean"))
    assert sorted(map(tuple, got.collect()), key=repr) == report(files, accepted)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_drops(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = [tuple(r) for r in spark.read.parquet(f"{folder}/mock_csv.parquet").select("file_name", "arrived_at").collect()]
    accepted = {r.file_name: r.accepted for r in queries.csv_file_report(spark, folder).collect()}
    assert sorted(map(tuple, queries.csv_missing_files(spark, folder).collect()), key=repr) == report(files, accepted)
