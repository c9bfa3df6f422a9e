"""Star join of order lines to orders, customers and parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import star_join
from eventide.tables import read_table

COLUMNS = ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice",
           "o_custkey", "o_orderdate", "c_name", "p_name", "p_retailprice"]


def order_lines(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    """Each order line with its order, customer and part, and the line total.

    Only the columns used are read from each table.
    """
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name", "p_retailprice")
    by_order = [(orders, "l_orderkey", "o_orderkey"), (customers, "o_custkey", "c_custkey")]
    by_part = [(parts, "l_partkey", "p_partkey")]
    # A shuffle carries what earlier joins added, and parts add least. Slices of orders are to meet the stored lines.
    dims = by_part + by_order if strategy == "merge" else by_order + by_part
    joined = star_join(lines, dims, strategy=strategy)
    return joined.select(*COLUMNS, (F.col("l_quantity") * F.col("p_retailprice")).alias("line_total"))


def star_join_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star join with every side shuffled and sort-merged."""
    return order_lines(spark, data_dir, "merge")


def star_join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star join with dimensions sent to every task, at once or in slices as their size
    in memory allows, so the order lines are not shuffled."""
    return order_lines(spark, data_dir, "broadcast")


# Reference SQL (DuckDB) of the star join (both strategies return these rows).
STAR_JOIN_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice, o_custkey, o_orderdate,
       c_name, p_name, p_retailprice, l_quantity * p_retailprice AS line_total
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN part ON l_partkey = p_partkey
"""
