"""CSV drop loading: hand-made files and the sample drops against a plain-Python reader."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmart.schema import STAGING_NAMES
from starmart.sources import csv_drops
from tests import csv_brute_force as bf

HEADER = ",".join(f'"{c}"' for c in STAGING_NAMES)


def record(**values):
    """One CSV record; unnamed columns are bare empty (NULL)."""
    return ",".join(values.get(c, "") for c in STAGING_NAMES)


# Made-up drop files for the tests: quoting, NULLs, date forms and bad values.
GOOD = "\n".join([
    HEADER,
    record(id="1", customer_first_name='"Ann ""Jr"""', product_description='"line one\nline two, with comma"',
           sale_date='"5/14/2021"', product_price="1.005", sale_quantity="2", store_state='""'),
    record(id="2", sale_date='"2021-05-14"', product_rating="4.5", customer_postal_code='"01234"'),
]) + "\n"
BOM_FILE = "\ufeff" + HEADER + "\n" + record(id="7", sale_total_price="12.50") + "\n"
BAD_NUMBER = HEADER + "\n" + record(id="1") + "\n" + record(id="2", sale_quantity="3 pcs") + "\n"
BAD_DATE = HEADER + "\n" + record(id="1", sale_date='"2021-02-30"') + "\n"
BAD_US_DATE = HEADER + "\n" + record(id="1", sale_date='"2/30/2021"') + "\n"
QUOTED_EMPTY_NUMBER = HEADER + "\n" + record(id='""') + "\n"
EXTRA_FIELD = HEADER + "\n" + record(id="1") + ",x\n"
DECIMAL_COMMA = HEADER + "\n" + record(id="1", product_price='"12,50"') + "\n"
STRAY_QUOTE = HEADER + "\n" + record(id="1", customer_first_name='"Ann"x') + "\n"
EMPTY_BODY = HEADER + "\n"
NUMBER_WITH_NEWLINE = HEADER + "\n" + record(id='"12\n"') + "\n"
YEAR_ZERO = HEADER + "\n" + record(id="1", sale_date='"0000-01-01"') + "\n"
BLANK_LINE = HEADER + "\n" + record(id="1") + "\n\n" + record(id="2") + "\n"
BLANK_END = HEADER + "\n" + record(id="1") + "\n\n"
WINDOWS_ENDS = "\r\n".join([HEADER, record(id="8", supplier_country='"Chile"', product_description='"a\r\nb"'), ""])

FILES = {
    "good.csv": (GOOD, 2, True), "bom.csv": (BOM_FILE, 1, True), "bad_number.csv": (BAD_NUMBER, 2, False),
    "bad_date.csv": (BAD_DATE, 1, False), "bad_us_date.csv": (BAD_US_DATE, 1, False),
    "quoted_empty_number.csv": (QUOTED_EMPTY_NUMBER, 1, False), "extra_field.csv": (EXTRA_FIELD, 1, False),
    "decimal_comma.csv": (DECIMAL_COMMA, 1, False), "stray_quote.csv": (STRAY_QUOTE, 1, False),
    "empty_body.csv": (EMPTY_BODY, 0, True), "number_with_newline.csv": (NUMBER_WITH_NEWLINE, 1, False),
    "year_zero.csv": (YEAR_ZERO, 1, False), "blank_line.csv": (BLANK_LINE, 3, False),
    "blank_end.csv": (BLANK_END, 2, False), "windows_ends.csv": (WINDOWS_ENDS, 1, True),
}


@pytest.fixture(scope="module")
def loaded(spark):
    files = spark.createDataFrame([(n, c) for n, (c, _, _) in FILES.items()], "file_name string, content string")
    rows, report = csv_drops.load_drop_files(files)
    return rows.collect(), {r.file_name: (r.records, r.accepted) for r in report.collect()}


def test_file_verdicts(loaded):
    _, report = loaded
    assert report == {n: (recs, ok) for n, (_, recs, ok) in FILES.items()}


def test_values_are_typed_and_kept_verbatim(loaded):
    rows, _ = loaded
    by_id = {r.id: r for r in rows}
    assert sorted(by_id) == [1, 2, 7, 8]
    assert (by_id[8].supplier_country, by_id[8].product_description) == ("Chile", "a\r\nb")
    one = by_id[1]
    assert one.customer_first_name == 'Ann "Jr"'
    assert one.product_description == "line one\nline two, with comma"
    assert one.sale_date == dt.date(2021, 5, 14) and by_id[2].sale_date == dt.date(2021, 5, 14)
    assert one.product_price == Decimal("1.01")
    assert one.store_state == "" and one.store_city is None
    assert by_id[2].customer_postal_code == "01234" and by_id[2].product_rating == Decimal("4.50")
    assert by_id[7].sale_total_price == Decimal("12.50")


def test_brute_force_agrees_on_hand_made_files():
    for name, (content, recs, ok) in FILES.items():
        n, accepted, _ = bf.parse_file(content)
        assert accepted == ok, name
        if ok:
            assert n == recs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sample_drops_match_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = spark.read.parquet(f"{folder}/mock_csv.parquet")
    rows, report = csv_drops.load_drop_files(files, spread=4)
    got_report = sorted(tuple(r) for r in report.collect())
    exp_report, exp_rows = [], []
    for r in pq.read_table(f"{folder}/mock_csv.parquet").to_pylist():
        n, ok, typed = bf.parse_file(r["content"])
        exp_report.append((r["file_name"], n, ok))
        exp_rows += typed
    assert got_report == sorted(exp_report)
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, exp_rows))
    # Law: records of accepted files add up to the rows loaded.
    assert sum(n for _, n, ok in got_report if ok) == len(exp_rows)


def test_read_drop_folder(spark, scratch):
    for name, (content, _, _) in list(FILES.items())[:3]:
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(content)
    files = csv_drops.read_drop_folder(spark, scratch)
    assert sorted(r.file_name for r in files.collect()) == sorted(list(FILES)[:3])
    assert csv_drops.read_drop_folder(spark, scratch, glob="*.none").count() == 0


def test_other_column_layouts(spark):
    """The parser takes any (name, kind) layout, not only the staging one."""
    # Made-up two-column files for the test.
    files = spark.createDataFrame([("a.csv", 'n,d\n1,"2/3/2024"\n,""\n'), ("b.csv", "n,d\nx,\n")],
                                  "file_name string, content string")
    rows, report = csv_drops.load_drop_files(files, columns=[("n", "int"), ("d", "date")])
    assert sorted(tuple(r) for r in report.collect()) == [("a.csv", 2, False), ("b.csv", 1, False)]
    ok = spark.createDataFrame([("c.csv", 'n,d\n1,"2/3/2024"\n,\n')], "file_name string, content string")
    rows, report = csv_drops.load_drop_files(ok, columns=[("n", "int"), ("d", "date")])
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([(1, dt.date(2024, 2, 3)), (None, None)], key=repr)


def test_empty_first_and_last_fields(spark):
    # Made-up records whose first or last field is bare empty, or all fields are.
    content = "h\n" + "\n".join([record(customer_first_name='"x"'), record(supplier_country='"y"'), record()]) + "\n"
    files = spark.createDataFrame([("e.csv", content)], "file_name string, content string")
    rows, report = csv_drops.load_drop_files(files)
    assert [tuple(r) for r in report.collect()] == [("e.csv", 3, True)]
    got = sorted(((r.id, r.customer_first_name, r.supplier_country) for r in rows.collect()), key=repr)
    assert got == sorted([(None, "x", None), (None, None, "y"), (None, None, None)], key=repr)
    assert bf.parse_file(content)[:2] == (3, True)


def test_rejection_reasons(spark):
    files = spark.createDataFrame([(n, c) for n, (c, _, _) in FILES.items()], "file_name string, content string")
    reasons = {r.file_name: r.problem for r in csv_drops.rejection_report(csv_drops.parse_drop_files(files)).collect()
               if r.problem is not None}
    assert reasons == {
        "bad_number.csv": "record 2: invalid sale_quantity",
        "bad_date.csv": "record 1: invalid sale_date",
        "bad_us_date.csv": "record 1: invalid sale_date",
        "quoted_empty_number.csv": "record 1: invalid id",
        "extra_field.csv": "record 1: 51 fields instead of 50",
        "decimal_comma.csv": "record 1: invalid product_price",
        "stray_quote.csv": "record 1: misplaced quote",
        "number_with_newline.csv": "record 1: invalid id",
        "year_zero.csv": "record 1: invalid sale_date",
        "blank_line.csv": "record 2: 1 fields instead of 50",
        "blank_end.csv": "record 2: 1 fields instead of 50",
    }


def _add_months(d, n):
    import calendar

    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    last = calendar.monthrange(y, m + 1)[1]
    return dt.date(y, m + 1, min(d.day, last))


def _whole_months_between(later, earlier):
    import calendar

    months = (later.year - earlier.year) * 12 + later.month - earlier.month
    both_month_ends = (later.day == calendar.monthrange(later.year, later.month)[1]
                       and earlier.day == calendar.monthrange(earlier.year, earlier.month)[1])
    return months if both_month_ends or later.day >= earlier.day else months - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rows_per_file(spark, data_root, scale):
    from starmart import queries as q

    folder = f"{data_root}/{scale}"
    at = STAGING_NAMES.index("sale_date")
    exp = {}
    for r in pq.read_table(f"{folder}/mock_csv.parquet").to_pylist():
        _, ok, typed = bf.parse_file(r["content"])
        if not ok:
            continue
        dates = [t[at] for t in typed]
        late = []
        for i in range(1, len(dates) - 1):
            d, prev, nxt = dates[i], dates[i - 1], dates[i + 1]
            if None not in (d, prev, nxt) and d <= _add_months(min(prev, nxt), -1):
                late.append(_whole_months_between(min(prev, nxt), d))
        exp[r["file_name"]] = (sum(d is not None for d in dates), len(late), max(late, default=None))
    got = {r.file_name: (r.dated_rows, r.late_rows, r.max_months_late)
           for r in q.late_rows_per_file(spark, folder).collect()}
    assert got == exp and any(v[1] for v in exp.values())


def test_late_rows_on_hand_made_files(spark):
    # Made-up drops: one record two months late, one mistyped future date, and a two-record file.
    dates = ["2021-05-10", "2021-03-01", "2021-05-12", "2040-02-29", "2021-05-20", "2021-05-21"]
    one = HEADER + "\n" + "\n".join(record(id=str(i), sale_date=f'"{d}"') for i, d in enumerate(dates)) + "\n"
    two = HEADER + "\n" + record(id="1", sale_date='"2021-05-10"') + "\n" + record(id="2", sale_date='"2020-01-01"') + "\n"
    files = spark.createDataFrame([("one.csv", one), ("two.csv", two)], "file_name string, content string")
    got = {r.file_name: (r.dated_rows, r.late_rows, r.max_months_late)
           for r in csv_drops.late_rows(csv_drops.parse_drop_files(files)).collect()}
    assert got == {"one.csv": (6, 1, 2), "two.csv": (2, 0, None)}
