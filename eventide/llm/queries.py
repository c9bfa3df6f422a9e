"""The text operators over whole tables: one function ``(spark, data_dir)`` for each job.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``archive_responses`` (see :func:`web_archive.response_records`) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (fingerprints, language, leaks, mixing, near_copies, pair_model, personal_data, repeats,
                          source_terms, token_blocks, token_counts, top_scores, web_archive)
from eventide.llm.encoder import tokenizer_json
from eventide.session import scratch_path
from eventide.tables import read_table

#: Marks the end of a document in written token ids.
END_ID = 2


def byte_level_tokenizer(folder: str | None = None) -> str:
    """The definition of the byte-level tokenizer in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return tokenizer_json(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and web page.

    A page declares its language in its markup and has the host of its address; a document
    is declared by ``lang`` and comes from ``source``. Exactly one of ``doc_id`` and ``page_id`` is set.
    """
    docs = read_table(spark, data_dir, "documents")
    model = language.text_model(docs.select("text", language.declared_code(F.col("lang")).alias("code")))
    none = F.lit(None).cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        none.alias("doc_id"), "page_id", F.regexp_replace("html", r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*(?:>|\z)", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*?\blang=[\"']?([a-z-]+)", 1).alias("declared"),
        F.regexp_extract(F.lower("url"), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"))
    records = docs.select("doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return language.identify(records.union(pages), model)


def web_archive_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of every archived response."""
    return web_archive.derived_records(web_archive.response_records(read_table(spark, data_dir, "archive_responses")))


def document_token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids begin in the written corpus, how many they are, and their checksum."""
    path = f"{scratch_path(spark, 'token-blocks')}/table"
    token_blocks.write_token_blocks(read_table(spark, data_dir, "documents"), path, byte_level_tokenizer(), END_ID)
    return token_blocks.read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, that no model learns from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 1


def pair_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a word-pair model of those that are not held out."""
    docs, out = read_table(spark, data_dir, "documents"), held_out(F.col("doc_id"))
    model = pair_model.fit(docs.where(~F.coalesce(out, F.lit(False))), scratch_path(spark, "pair-model"))
    return pair_model.scored(docs, model, out)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), byte_level_tokenizer(), limit=512)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 hundredths of their union."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), percent=85, shingle=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_scores.top_scores(read_table(spark, data_dir, "embeddings"), F.pmod("vec_id", F.lit(50)) == 0, k=5)


def source_mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.mixing_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of what fixed forms match, and all spans."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.FORMS), F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with or without exchanged numbers, names and units."""
    return leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_stretch_report(docs: DataFrame) -> DataFrame:
    """Number of runs in each document, the run with most periods, and checksums of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return repeats.repeated_stretches(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def near_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits at most."""
    return fingerprints.near_fingerprints(read_table(spark, data_dir, "documents"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language depart in their use of words, and the words that set each apart."""
    return source_terms.source_divergence(read_table(spark, data_dir, "documents"))
