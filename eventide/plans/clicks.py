"""Click jobs: enrichment with the user table, clicks per city and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_seconds
from eventide.operators.aggregates import pair_counts
from eventide.operators.joins import MAX_BROADCAST_BYTES, enrich, join_table
from eventide.operators.sizes import broadcast_bytes, task_count
from eventide.operators.windows import sessions
from eventide.plans.common import drain_append, topic_rows
from eventide.session import scratch_path
from eventide.tables import USER_PROFILES, read_table
from eventide.plans.reference import decoded_topic

TOPIC = "clickstream"
COLUMNS = ["user_id", "product_id", "timestamp", "name", "age", "city"]


def enriched_clicks(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks with the attributes of their user; unknown or null users drop out."""
    return enrich(clicks, users.select("user_id", "name", "age", "city"), on="user_id") \
        .select(*COLUMNS)


def click_user_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks joined to the user table read once as a static side."""
    stream = enriched_clicks(topic_rows(spark, data_dir, TOPIC, stream=True),
                             read_table(spark, data_dir, USER_PROFILES))
    return drain_append(spark, stream, "click-enrichment")


def click_city_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per city and product."""
    rows = enriched_clicks(topic_rows(spark, data_dir, TOPIC),
                           read_table(spark, data_dir, USER_PROFILES))
    return rows.groupBy("city", "product_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def click_sessions(spark: SparkSession, data_dir: str, gap_s: int = 30 * 60) -> DataFrame:
    """Each user's clicks in sessions: a pause of more than ``gap_s`` ends one."""
    found = sessions(topic_rows(spark, data_dir, TOPIC), "user_id", "timestamp", "product_id", gap_s)
    return found.select("user_id", from_epoch_seconds("first").alias("session_start"), from_epoch_seconds("last").alias("session_end"),
                        F.col("rows").alias("clicks"), F.col("values").alias("products"))


def recommendations(clicks: DataFrame, n: int = 5, task_rows: int = 2_000_000) -> DataFrame:
    """For each user, up to ``n`` products they did not click, by how many users clicked them along with the user's own.

    Two products are linked by every user who clicked both. A product's score for a user is the
    sum of its links to all that the user clicked; equal scores go by product id.

    Nearly every user has a score for nearly every product, so scores are summed and ranked in the
    task that has the user's clicks, to which the links are sent. A task looks up about ``task_rows`` links.
    Only links too large for that are shuffled, and the scores with them.

    Far more links are looked up than there are clicks, so products are numbered in the order of their
    ids, and their ids come back with the ranked rows.
    """
    spark = clicks.sparkSession
    path = scratch_path(spark, "recommendations")
    clicks.where("user_id is not null and product_id is not null").select("user_id", "product_id").distinct().write.parquet(f"{path}/clicked")
    named = spark.read.parquet(f"{path}/clicked")
    # Numbers depend on how the sorted rows are spread, so they are given once and stored.
    named.select("product_id").distinct().orderBy("product_id").select("product_id", F.monotonically_increasing_id().alias("product")).write.parquet(f"{path}/products")
    products = spark.read.parquet(f"{path}/products")
    join_table(named, products, "product_id").select("user_id", "product").write.parquet(f"{path}/numbered")
    clicked = spark.read.parquet(f"{path}/numbered")
    # A product's link to itself has no count: it marks what the user clicked.
    both = F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("other"), "together"),
                             F.struct(F.col("b").alias("product"), F.col("a").alias("other"), "together")))
    itself = products.select("product", F.col("product").alias("other"), F.lit(None).cast("long").alias("together"))
    pair_counts(clicked, "user_id", "product").select(both.alias("link")).select("link.*").union(itself).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    if broadcast_bytes(links, MAX_BROADCAST_BYTES) <= MAX_BROADCAST_BYTES:
        lookups = clicked.groupBy("product").count().join(links.groupBy("product").agg(F.count(F.lit(1)).alias("links")), "product") \
            .agg(F.sum(F.col("count") * F.col("links"))).first()[0] or 0
        clicked, links = clicked.repartition(max(task_count(clicked), lookups // task_rows), "user_id"), F.broadcast(links)
    scores = clicked.join(links, "product").groupBy("user_id", F.col("other").alias("product")).agg(
        F.sum("together").alias("score"), F.bool_or(F.col("together").isNull()).alias("clicked"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product")
    ranked = scores.where("not clicked").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return join_table(ranked, products, "product").select("user_id", "rank", "product_id", "score")


def click_product_recommendations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Products that users with the same clicks clicked most."""
    return recommendations(topic_rows(spark, data_dir, TOPIC), n)


# Reference SQL (DuckDB) of the click sessions.
CLICK_SESSIONS_SQL = f"""
WITH turns AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER in_turn <= 1800 THEN 0 ELSE 1 END AS begins
  FROM {decoded_topic("clickstream")} WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW in_turn AS (PARTITION BY user_id ORDER BY "timestamp")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM turns)
SELECT user_id, make_timestamp(min("timestamp") * 1000000) AS session_start, make_timestamp(max("timestamp") * 1000000) AS session_end,
  count(*) AS clicks, count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, session
"""

# Reference SQL (DuckDB) of the recommendations.
CLICK_PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT user_id AS u, product_id AS p FROM {decoded_topic("clickstream")}
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
links AS (SELECT x.p AS p, y.p AS other, count(*) AS n FROM c AS x JOIN c AS y ON x.u = y.u AND x.p <> y.p GROUP BY ALL),
scores AS (SELECT u, other AS p, sum(n) AS score FROM c JOIN links USING (p) GROUP BY ALL)
SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY score DESC, p) AS rank, p AS product_id, score
FROM scores ANTI JOIN c USING (u, p) QUALIFY rank <= 5
"""

# Reference SQL (DuckDB) of the enriched clicks.
CLICK_USER_ENRICHMENT_SQL = f"""
SELECT c.user_id, c.product_id, c."timestamp", u.name, u.age, u.city
FROM {decoded_topic("clickstream")} AS c JOIN user_profiles AS u ON c.user_id = u.user_id
"""

# Reference SQL (DuckDB) of the clicks per city and product.
CLICK_CITY_PRODUCT_COUNTS_SQL = f"""
SELECT city, product_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ({CLICK_USER_ENRICHMENT_SQL})
GROUP BY ALL
"""
