"""Reports that apply each text operator to a full table, with one output row per input row.

The data directory contains `documents`, `labels`, `benchmark` and `pages`, as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrace.llm.decontamination import find_contamination
from fieldtrace.llm.exact_dedup import duplicate_groups
from fieldtrace.llm.language_id import fit_language_profiles, with_language
from fieldtrace.llm.line_dedup import remove_repeated_lines
from fieldtrace.llm.mixing import plan_mix
from fieldtrace.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from fieldtrace.llm.page_differencing import extract_main_text
from fieldtrace.llm.quality import fit_quality_model, with_quality_score
from fieldtrace.llm.rows import text_bytes
from fieldtrace.llm.sharding import assign_shards, write_shards
from fieldtrace.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from fieldtrace.session import new_scratch_path
from fieldtrace.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Flag the third of the documents held out from training. Null ids are never held out."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return hash_bucket.eqNullSafe(1)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the canonical document for each text, ignoring ASCII case."""
    return duplicate_groups(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with source weights 5, 2, 1."""
    plan = plan_mix(read(spark, data_dir, "documents"))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read(spark, data_dir, "documents")
    predictions = with_language(
        docs, fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs = read(spark, data_dir, "documents")
    contamination = find_contamination(docs, read(spark, data_dir, "benchmark"))
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a shingle similarity threshold of 85%."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilaritySettings(min_percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by its nearest labelled neighbours in the training split."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, with a size and checksum that a loader can verify.

    Full documents are written as shards to shared scratch storage, then read back for the manifest.

    The size includes one end-of-document byte. The sharding strategy (`law`) balances row counts,
    so changing the shard count reassigns all rows and `grown_shard` is always null.
    """
    sharded = assign_shards(read(spark, data_dir, "documents"))
    output_path = new_scratch_path(spark)
    write_shards(sharded, output_path)
    stored = spark.read.schema(sharded.schema).parquet(output_path)
    return stored.select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "partner_id", "n_shared")


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify each page's URL by `URL_RULES`, falling back to a model fit on `labelled_urls`."""
    classified = classify_urls(
        read(spark, data_dir, "pages"), train_url_model(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
