"""From raw documents to packed token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept.
The first four return documents, the last one tells where each document's ids are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language, leaks, mixing, near_copies, queries, token_blocks
from eventide.llm.common import stored
from eventide.session import scratch_path
from eventide.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus declares; text in none of them goes."""
    model = language.text_model(docs.select("text", language.declared_code(F.col("lang")).alias("code")))
    rows = docs.select(F.struct("*").alias("row"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return language.identify(rows, model).where("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies at a similarity of 0.8."""
    return near_copies.drop_near_copies(docs, percent=80, shingle=5)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes all token ids in blocks; returns each document's place, length and checksum."""
    path = f"{scratch_path(spark, 'token-blocks')}/table"
    token_blocks.write_token_blocks(docs, path, queries.byte_level_tokenizer(), queries.END_ID)
    return token_blocks.read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("known language", known_language),
    ("one of each near-copy group", one_of_each_group),
    ("without benchmark items", without_benchmark_items),
    ("mixed sources", mixed_sources),
    ("packed tokens", packed_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
