"""Retail jobs: typed warehouse load with a quarantine, spend per customer, JDBC copy."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import pair_counts
from eventide.session import scratch_path
from eventide.sinks.writers import load_table, read_warehouse, write_jdbc
from eventide.sources.jdbc import read_jdbc
from eventide.tables import RETAIL_ROWS, read_table

TEXT_COLUMNS = ["invoice_no", "stock_code", "description", "customer_id", "country"]
LOADED_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                  "unit_price", "customer_id", "country"]
DATE_FORMAT = "M/d/yyyy H:mm"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def parse_rows(rows: DataFrame) -> DataFrame:
    """Typed fields of the text rows, with ``reason`` null when every non-empty
    typed field parses (null or empty text is accepted as null)."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("invoice_date")
    quantity = F.when(q.rlike(INTEGER_TEXT), q.try_cast("int"))
    price = F.when(p.rlike(DECIMAL_TEXT), p.try_cast("float"))
    date = F.call_function("try_to_date", d, F.lit(DATE_FORMAT))
    parsed = rows.select(*TEXT_COLUMNS, q.alias("quantity_text"), p.alias("unit_price_text"),
                         d.alias("invoice_date_text"), quantity.alias("quantity"),
                         price.alias("unit_price"), date.alias("invoice_date"))
    reason = (F.when(~_blank(F.col("quantity_text")) & F.col("quantity").isNull(),
                     F.lit("bad quantity"))
              .when(~_blank(F.col("unit_price_text")) & F.col("unit_price").isNull(),
                    F.lit("bad unit_price"))
              .when(~_blank(F.col("invoice_date_text")) & F.col("invoice_date").isNull(),
                    F.lit("bad invoice_date")))
    return parsed.withColumn("reason", reason)


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose typed fields all parse, with the price's text kept for exact sums."""
    return parse_rows(read_table(spark, data_dir, RETAIL_ROWS)).where(F.col("reason").isNull())


def retail_warehouse_load(spark: SparkSession, data_dir: str, database: str = "retail",
                          table: str | None = None, location: str | None = None) -> DataFrame:
    """Create the database if missing, drop and recreate the typed table and load
    it; rejected rows go with their reason to ``<table>_rejects``. Without a name, each
    load has a table of its own, so that it leaves the results of earlier ones alone."""
    table = table or f"online_retail_{uuid.uuid4().hex[:12]}"
    parsed = parse_rows(read_table(spark, data_dir, RETAIL_ROWS))
    if location is None and not spark.catalog.databaseExists(database):
        location = scratch_path(spark, f"warehouse-{database}")
    load_table(parsed.where(F.col("reason").isNull()).select(*LOADED_COLUMNS), database, table,
               location)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        *TEXT_COLUMNS, F.col("quantity_text").alias("quantity"),
        F.col("unit_price_text").alias("unit_price"),
        F.col("invoice_date_text").alias("invoice_date"), "reason")
    load_table(rejects, database, f"{table}_rejects", location)
    return read_warehouse(spark, database, table).select(*LOADED_COLUMNS)


def retail_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer: quantity times the exact written price, cancellations subtracting.

    The decimal places are those of the longest price. A price with more digits in all
    than an exact product can hold ends the job.
    """
    return customer_spend(loaded_rows(spark, data_dir))


def customer_spend(rows: DataFrame) -> DataFrame:
    """Spend and lines per customer over loaded rows."""
    text = F.nullif(F.col("unit_price_text"), F.lit(""))
    places = rows.agg(F.max(F.char_length(F.substring_index(F.concat(text, F.lit(".")), ".", 2)) -
                            F.char_length(F.substring_index(text, ".", 1)) - 1)).first()[0] or 0
    amount = F.col("quantity") * text.cast(f"decimal(27,{max(0, min(places, 27))})")
    return rows.groupBy("customer_id").agg(
        F.sum(amount).cast("double").alias("total_purchase_amount"),
        F.count(F.lit(1)).alias("line_count"))


def basket_rules(rows: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Rules between two products that at least ``min_support`` of all baskets hold together.

    A basket has the distinct products of an invoice; cancellations are none. A pair cannot be more
    frequent than its products, so rare products are left out before pairing.
    """
    held = rows.where("invoice_no is not null and stock_code is not null and not startswith(invoice_no, 'C')") \
        .select("invoice_no", "stock_code").distinct()
    total = held.agg(F.count_distinct("invoice_no")).first()[0]
    enough = lambda count: F.col(count) >= F.lit(Decimal(str(min_support)) * total)
    products = held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(enough("n"))
    pairs = pair_counts(held.join(products, "stock_code", "left_semi"), "invoice_no", "stock_code").where(enough("together"))
    both = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "together").union(pairs.select("b", "a", "together"))
    ante, cons = (products.select(F.col("stock_code").alias(c), F.col("n").alias(f"n_{c}")) for c in ("antecedent", "consequent"))
    n, a, c = F.col("together"), F.col("n_antecedent"), F.col("n_consequent")
    return both.join(ante, "antecedent").join(cons, "consequent").select(
        "antecedent", "consequent", n.alias("baskets"), (n / F.lit(total)).alias("support"), (n / a).alias("confidence"),
        (n.cast("double") * total / (a * c)).alias("lift"))


def retail_basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Which products are bought together, and how much more often than by chance."""
    return basket_rules(read_table(spark, data_dir, RETAIL_ROWS), min_support)


def jdbc_roundtrip(spark: SparkSession, rows: DataFrame, url: str, table: str,
                   properties: dict | None = None, num_partitions: int = 4) -> DataFrame:
    """Append rows to a database table and read it back in parallel ranges of a
    numeric column added for the split."""
    numbered = rows.withColumn("row_id", F.monotonically_increasing_id())
    write_jdbc(numbered, url, table, mode="append", properties=properties)
    bounds = numbered.agg(F.min("row_id"), F.max("row_id")).first()
    lower, upper = (bounds[0] or 0), (bounds[1] or 0)
    back = read_jdbc(spark, url, table, properties, column="row_id", lower_bound=lower,
                     upper_bound=upper + 1, num_partitions=num_partitions)
    return back.drop("row_id")


_RETAIL_PARSED = r"""(SELECT *,
  CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS q,
  CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(unit_price AS DECIMAL(20, 6)) END AS p,
  CAST(try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS d
FROM retail_rows)"""
_RETAIL_LOADED = f"""(SELECT * FROM {_RETAIL_PARSED}
WHERE (quantity IS NULL OR quantity = '' OR q IS NOT NULL)
  AND (unit_price IS NULL OR unit_price = '' OR p IS NOT NULL)
  AND (invoice_date IS NULL OR invoice_date = '' OR d IS NOT NULL))"""

# Reference SQL (DuckDB) of the loaded warehouse rows.
RETAIL_WAREHOUSE_LOAD_SQL = f"""
SELECT invoice_no, stock_code, description, q AS quantity, d AS invoice_date,
       CAST(p AS FLOAT) AS unit_price, customer_id, country
FROM {_RETAIL_LOADED}
"""

# Reference SQL (DuckDB) of the spend per customer.
RETAIL_CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, CAST(sum(q * p) AS DOUBLE) AS total_purchase_amount, count(*) AS line_count
FROM {_RETAIL_LOADED} GROUP BY customer_id
"""

# Reference SQL (DuckDB) of the basket rules.
RETAIL_BASKET_RULES_SQL = """
WITH b AS (SELECT DISTINCT invoice_no AS i, stock_code AS s FROM retail_rows WHERE invoice_no NOT LIKE 'C%' AND stock_code IS NOT NULL),
n AS (SELECT count(DISTINCT i) AS total FROM b), one AS (SELECT s, count(*) AS k FROM b GROUP BY s),
two AS (SELECT x.s AS a, y.s AS c, count(*) AS k FROM b AS x JOIN b AS y ON x.i = y.i AND x.s <> y.s GROUP BY ALL)
SELECT two.a AS antecedent, two.c AS consequent, two.k AS baskets, two.k / total AS support, two.k / a.k AS confidence,
  (two.k / a.k) / (c.k / total) AS lift
FROM two, n JOIN one AS a ON a.s = two.a JOIN one AS c ON c.s = two.c WHERE 100 * two.k >= total
"""
