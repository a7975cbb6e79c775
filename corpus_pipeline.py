"""Pipeline that turns raw documents into a shuffled, sharded training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. It handles
nulls, ties and duplicate rows as documented by its operator in `fieldtrace.llm`, passes extra
columns through unchanged, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.llm.decontamination import drop_contaminated
from fieldtrace.llm.language_id import drop_unidentified, fit_language_profiles
from fieldtrace.llm.mixing import mix_sources
from fieldtrace.llm.near_dedup import drop_near_duplicates
from fieldtrace.llm.queries import is_held_out, read
from fieldtrace.llm.sharding import assign_shards
from fieldtrace.session import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`.

    Language profiles are fitted on the input. Without labels, every document with a letter is kept.
    """
    return drop_unidentified(docs, fit_language_profiles(docs.filter(~is_held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights 5, 2 and 1 in turn; copies keep the original id."""
    return mix_sources(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including copies, a `shard` (one of 16) and a unique `slot` within it."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each to Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
