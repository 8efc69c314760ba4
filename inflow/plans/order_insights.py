"""What the stored orders say about customers, restaurants and prices; an order stored several times counts once."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.operators.cleaning import first_per_key
from inflow.plans._io import load
from inflow.plans.lake_jobs import DEDUP_ORDER
from inflow.session import run_dir

_FIRST_COPIES = """
WITH orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY file_time NULLS FIRST, file_path NULLS FIRST, created_at NULLS FIRST, amount NULLS FIRST,
               customer_name NULLS FIRST, restaurant_name NULLS FIRST, item NULLS FIRST, order_status NULLS FIRST) AS rn
    FROM lake_orders) WHERE rn = 1)"""


def _orders(spark: SparkSession, root: str) -> DataFrame:
    """The first stored copy of every order."""
    (stored,) = load(spark, root, "lake_orders")
    return first_per_key(stored, "order_id", DEDUP_ORDER)


CUSTOMER_RETENTION_SQL = _FIRST_COPIES + """,
weeks AS (
  SELECT DISTINCT customer_name, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM orders WHERE customer_name IS NOT NULL AND created_at IS NOT NULL),
firsts AS (SELECT customer_name, min(week) AS first_week FROM weeks GROUP BY ALL)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS customers
FROM weeks JOIN firsts USING (customer_name) GROUP BY ALL
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the week of their first order, and how many of them order again in each later week.

    A customer is reduced to one row per week before the first week is
    looked up, so a customer with very many orders costs no more than others.
    """
    named = _orders(spark, root).where("customer_name IS NOT NULL AND created_at IS NOT NULL")
    weeks = named.select("customer_name", F.date_trunc("week", "created_at").cast("date").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("customer_name")).alias("first_week")
    later = F.floor(F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    return weeks.select("week", first).groupBy("first_week", later).agg(F.count(F.lit(1)).alias("customers"))


RESTAURANT_RECOMMENDATIONS_SQL = _FIRST_COPIES + """,
visits AS (SELECT DISTINCT customer_name, restaurant_name FROM orders WHERE customer_name IS NOT NULL AND restaurant_name IS NOT NULL),
pairs AS (
  SELECT a.restaurant_name, b.restaurant_name AS other_restaurant, count(*) AS customers
  FROM visits a JOIN visits b ON a.customer_name = b.customer_name AND a.restaurant_name <> b.restaurant_name GROUP BY ALL)
SELECT restaurant_name, CAST(position AS INTEGER) AS position, other_restaurant, customers
FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_name ORDER BY customers DESC, other_restaurant) AS position FROM pairs)
WHERE position <= 10
"""


def restaurant_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each restaurant the ``n`` others that share most customers with it.

    Each pair of restaurants is counted once per customer and in one
    direction, with counts added up before they are shuffled. The visits are
    staged, so the join can split a customer who knows very many restaurants.
    """
    path = f"{run_dir(spark, 'recommendations')}/visits"
    orders = _orders(spark, root).where("customer_name IS NOT NULL AND restaurant_name IS NOT NULL")
    orders.select("customer_name", "restaurant_name").distinct().write.parquet(path)
    visits = spark.read.schema("customer_name string, restaurant_name string").parquet(path)
    others = visits.withColumnRenamed("restaurant_name", "other_restaurant")
    pairs = visits.join(others, "customer_name").where("restaurant_name < other_restaurant")
    shared = pairs.groupBy("restaurant_name", "other_restaurant").agg(F.count(F.lit(1)).alias("customers"))
    ends = F.array(F.struct("restaurant_name", "other_restaurant"), F.struct(F.col("other_restaurant").alias("restaurant_name"), F.col("restaurant_name").alias("other_restaurant")))
    both = shared.select("customers", F.inline(ends))
    best_first = Window.partitionBy("restaurant_name").orderBy(F.desc("customers"), "other_restaurant")
    ranked = both.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= n)
    return ranked.select("restaurant_name", "position", "other_restaurant", "customers")


SUSPICIOUS_AMOUNTS_SQL = _FIRST_COPIES + """,
usual AS (SELECT item, quantile_disc(amount, 0.5) AS usual_amount FROM orders WHERE amount > 0 GROUP BY item)
SELECT order_id, o.item, amount, usual_amount
FROM orders o JOIN usual u ON o.item IS NOT DISTINCT FROM u.item
WHERE amount > 20 * usual_amount
"""


def suspicious_amounts(spark: SparkSession, root: str, factor: float = 20) -> DataFrame:
    """Orders that cost more than ``factor`` times the median amount of their item.

    The median comes from the number of orders per item and amount, which is
    small even for an item that fills a third of the lake. Only the amounts
    beyond the limit are joined with the orders, by item and amount.
    """
    orders = _orders(spark, root).where("amount > 0").select("order_id", "item", "amount")
    item = Window.partitionBy("item")
    counts = orders.groupBy("item", "amount").agg(F.count(F.lit(1)).alias("orders"))
    ranked = counts.select("item", "amount", F.sum("orders").over(item.orderBy("amount")).alias("up_to"), F.sum("orders").over(item).alias("all"))
    usual = F.min(F.when(2 * F.col("up_to") >= F.col("all"), F.col("amount"))).over(item)
    high = ranked.select(F.col("item").alias("of"), F.col("amount").alias("high"), usual.alias("usual_amount"))
    high = high.where(F.col("high") > F.col("usual_amount") * F.lit(decimal.Decimal(str(factor))))
    same = F.col("item").eqNullSafe(F.col("of")) & (F.col("amount") == F.col("high"))
    return orders.join(high, same).select("order_id", "item", "amount", "usual_amount")
