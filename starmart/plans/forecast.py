"""Forecast each product's monthly units, for ordering stock.

A product's level is the mean of its past monthly units, recent months weighing more; the season of all
products together shapes it over the year.  Single products sell too little for a season of their own.
Both are plain sums over sale lines, so a product holding a third of all sales reaches the shuffle as one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months of sales that count, in whole years so that every season counts equally often.
HISTORY_MONTHS = 60
#: Weight of a month against the month after it.
DECAY = 0.97


def _month_number(year: Column | int, month: Column | int) -> Column | int:
    return year * 12 + month - 1


def product_demand_forecast(fact: DataFrame, dates: DataFrame, year: int, month: int, months: int = 6) -> DataFrame:
    """Expected and actual units of every product for ``months`` months from the given one on.

    Only sales before that month shape the forecast, and only products sold before it are listed.  Sales
    without a product or a known date are left out; a missing quantity counts as 0.
    """
    first = _month_number(year, month)
    calendar = dates.select("date_id", _month_number(F.col("year_num"), F.col("month_num")).alias("month")).dropna()
    units = F.coalesce("sale_quantity", F.lit(0)).cast("long")
    sales = (fact.filter(F.col("product_id").isNotNull()).join(calendar, "date_id")
             .select("product_id", units.alias("units"), "month", (F.lit(first) - F.col("month")).alias("age")))
    counts = F.col("age").between(1, HISTORY_MONTHS)

    weight = sum(DECAY ** age for age in range(1, HISTORY_MONTHS + 1))
    ahead = range(first, first + months)
    products = sales.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(counts, F.col("units") * F.pow(F.lit(DECAY), "age"))) / weight, F.lit(0.0)).alias("level"),
        F.max(F.col("age") > 0).alias("known"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("month") == m, F.col("units"))), F.lit(0)) for m in ahead]).alias("actual"),
    ).filter("known")

    season = F.col("month") % 12
    totals = sales.filter(counts).agg(
        F.sum("units").alias("total"),
        F.array(*[F.coalesce(F.sum(F.when(season == s, F.col("units"))), F.lit(0)) for s in range(12)]).alias("by_season"))
    seasons = (totals.filter("total > 0").select("total", F.posexplode("by_season").alias("season", "units"))
               .select("season", (12 * F.col("units") / F.col("total")).alias("factor")))

    rows = products.select("product_id", "level", F.posexplode("actual").alias("step", "actual_units"))
    rows = rows.withColumn("month", F.lit(first) + F.col("step")).withColumn("season", season)
    forecast = F.greatest(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return rows.join(seasons, "season", "left").select(
        "product_id",
        F.floor(F.col("month") / 12).cast("int").alias("year_num"),
        (F.col("season") + 1).cast("int").alias("month_num"),
        forecast.alias("forecast_units"),
        "actual_units",
    )
