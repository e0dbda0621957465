"""Whole-table analyses of sales: customer scores, and products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.values import money_sum
from freshet.plans.common import prepare
from freshet.session import scratch_path
from freshet.sources import table as tbl
from freshet.sources.inputs import load

SCORES = 5


def score_bounds(spark: SparkSession, df: DataFrame, col: str, scores: int = SCORES) -> list[str | None]:
    """The least value of each score above 1, as text; a score is 1 + the whole part of scores * smaller rows / rows.

    Rows are counted per value, and the values dealt to tasks by ranges.  The
    ranges' totals say how many rows lie before each range, so no task sees more
    than its own range.  A bound is null if no value reaches its score.
    """
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(col).withColumn("part", F.spark_partition_id())
    values = tbl.materialize(spark, values, scratch_path(spark, f"values-{col}"))
    totals = values.groupBy("part").agg(F.sum("n").alias("total")).orderBy("part")  # one row per task
    before = totals.withColumn("before", F.sum("total").over(Window.orderBy("part")) - F.col("total"))
    line = Window.partitionBy("part").orderBy(col)
    smaller = F.col("before") + F.sum("n").over(line) - F.col("n")
    ranked = values.join(F.broadcast(before), "part").withColumn("smaller", smaller)
    rows = df.count()
    return list(ranked.agg(*[F.min(F.when(F.col("smaller") * scores >= F.lit(rows) * k, F.col(col))).cast("string") for k in range(1, scores)]).first())


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buying customer's last purchase, number of purchases and spend, each scored from 1 to 5 against all others."""
    prepare(spark, "customer_segments")
    sales = load(spark, folder, "sales_detail").where(F.col("customer_id").isNotNull())
    customers = sales.groupBy("customer_id").agg(
        F.max("created_at").alias("last_purchase_at"), F.count_distinct("sale_id").alias("num_purchases"),
        F.coalesce(money_sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_spend"))
    customers = tbl.materialize(spark, customers, scratch_path(spark, "customers"))
    measures = {"recency_score": "last_purchase_at", "frequency_score": "num_purchases", "spend_score": "total_spend"}
    for score, col in measures.items():
        kind = customers.schema[col].dataType
        passed = [F.when(F.col(col) >= F.lit(bound).cast(kind), 1).otherwise(0) for bound in score_bounds(spark, customers, col) if bound is not None]
        customers = customers.withColumn(score, sum(passed, F.lit(1)).cast("int"))
    return customers


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share a sale: in how many sales, and how much more often than chance (lift)."""
    prepare(spark, "products_bought_together")
    baskets = load(spark, folder, "sales_detail").select("sale_id", "product_id").distinct()
    baskets = tbl.materialize(spark, baskets, scratch_path(spark, "baskets"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(baskets.withColumnRenamed("product_id", "product_b"), "sale_id")
    pairs = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("num_sales"))
    sales = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    number = baskets.agg(F.count_distinct("sale_id")).first()[0]
    for side in ("a", "b"):
        pairs = pairs.join(sales.withColumnsRenamed({"product_id": f"product_{side}", "n": f"n_{side}"}), f"product_{side}")
    lift = F.col("num_sales") * F.lit(float(number)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "num_sales", lift.alias("lift"))


# --------------------------------------------------------------------------
# The same results stated over the raw table (DuckDB).

_score = lambda col: f"CAST(1 + 5 * (rank() OVER (ORDER BY {col}) - 1) // count(*) OVER () AS INTEGER)"
CUSTOMER_SEGMENTS_SQL = f"""
SELECT *, {_score("last_purchase_at")} AS recency_score, {_score("num_purchases")} AS frequency_score, {_score("total_spend")} AS spend_score
FROM (SELECT customer_id, max(created_at) AS last_purchase_at, count(DISTINCT sale_id) AS num_purchases,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_spend
      FROM sales_detail WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

PRODUCT_PAIRS_SQL = """
WITH baskets AS (SELECT DISTINCT sale_id, product_id FROM sales_detail),
sales AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS num_sales,
       count(*) * (SELECT count(DISTINCT sale_id) FROM baskets)::DOUBLE / (any_value(a.n) * any_value(b.n)) AS lift
FROM baskets x JOIN baskets y ON x.sale_id = y.sale_id AND x.product_id < y.product_id
JOIN sales a ON a.product_id = x.product_id JOIN sales b ON b.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""
