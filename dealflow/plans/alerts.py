"""Jobs that watch sales for unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.operators.purchases import latest_state
from dealflow.plans.purchases import LATEST_PURCHASE_STATE_SQL
from dealflow.session import materialize, read_table, run_dir

USUAL_DAYS = 28


def city_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a city sold far more or less than in the 28 days before:
    (city_id, purchase_day, purchases, usual, spread).

    A day is reported if its purchases differ from the mean of the days before by more
    than three standard deviations.  Days without purchases count as 0; the first 28
    days of the table are not judged.  Purchases are counted by city and day
    first, so only these counts are put in order.
    """
    day = F.when(F.col("purchase_day").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("purchase_day").try_cast("date"))
    sales = latest_state(read_table(spark, data_dir, "purchases")).select("city_id", day.alias("day")).dropna()
    counts = materialize(sales.groupBy("city_id", "day").agg(F.count(F.lit(1)).alias("purchases")), f"{run_dir(spark, 'alerts')}/counts")
    first, last = (F.lit(day).cast("date") for day in counts.agg(F.min("day"), F.max("day")).first())
    calendar = counts.select("city_id").distinct().select("city_id", F.explode(F.sequence(first, last)).alias("day"))
    sold = calendar.join(counts, ["city_id", "day"], "left").fillna(0, ["purchases"])
    before = Window.partitionBy("city_id").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    total, squares = F.sum("purchases").over(before), F.sum(F.col("purchases") * F.col("purchases")).over(before)
    # Whole numbers decide, so that a day at exactly three standard deviations is no alert.
    judged = sold.withColumns({"total": total, "scatter": USUAL_DAYS * squares - total * total}).where(F.col("day") >= F.date_add(first, USUAL_DAYS))
    distance = USUAL_DAYS * F.col("purchases") - F.col("total")
    return judged.where(distance * distance > 9 * F.col("scatter")).select(
        "city_id",
        F.col("day").cast("string").alias("purchase_day"),
        "purchases",
        (F.col("total") / USUAL_DAYS).alias("usual"),
        (F.sqrt("scatter") / USUAL_DAYS).alias("spread"),
    )


# Reference SQL (DuckDB).
UNUSUAL_CITY_DAYS_SQL = rf"""
WITH s AS (
  SELECT city_id, try_cast(purchase_day AS DATE) AS day FROM ({LATEST_PURCHASE_STATE_SQL})
  WHERE city_id IS NOT NULL AND regexp_full_match(purchase_day, '\d{{4}}-\d\d-\d\d') AND try_cast(purchase_day AS DATE) IS NOT NULL),
c AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM s),
n AS (
  SELECT k.city_id, c.day, count(s.day) AS purchases
  FROM (SELECT DISTINCT city_id FROM s) k CROSS JOIN c LEFT JOIN s ON s.city_id = k.city_id AND s.day = c.day
  GROUP BY k.city_id, c.day),
w AS (
  SELECT *, avg(purchases) OVER b AS usual, stddev_pop(purchases) OVER b AS spread, count(*) OVER b AS days
  FROM n WINDOW b AS (PARTITION BY city_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT city_id, day::VARCHAR AS purchase_day, purchases, usual, spread
FROM w WHERE days = 28 AND abs(purchases - usual) > 3 * spread + 1e-9
"""
