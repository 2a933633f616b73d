"""The command line lists and runs queries."""

from starmart.__main__ import available, main


def test_list(capsys):
    assert main(["list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "top_products_by_quantity" in names and "star_refresh" in names and "staging" not in names
    assert not [n for n in names if n.endswith("_exact")]
    assert set(names) == set(available())


def test_run_writes_output(spark, sf0001, scratch):
    assert main(["run", "yearly_revenue", sf0001, "--output", f"{scratch}/out", "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(f"{scratch}/out")
    assert back.columns == ["year_num", "year_revenue"] and back.count() > 0


def test_explain(sf0001, capsys):
    assert main(["run", "mart_sales_time", sf0001, "--explain"]) == 0
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "PushedFilters: [IsNotNull(date_id)]" in plan
