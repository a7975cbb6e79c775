"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more if its hash falls below the fractional part of the rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import unique_column_name
from fieldtrace.llm.numbering import with_global_row_number
from fieldtrace.llm.rows import array_literal, hash_to_unit_interval, with_lookup
from fieldtrace.session import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    `weights` are assigned round-robin to sources in code point order, nulls last. The total target
    is `budget` times the corpus word count. Each source's target is capped at `max_repeats` times
    its size, and any excess is redistributed among the other sources by weight.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights) <= 0:
            raise ValueError("a recipe needs weights, and all must be positive")
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "budget must not be negative, and max_repeats is at least 1"
            )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Resample `docs`, emitting as many unchanged copies of each row as `plan_mix` specifies."""
    rates = source_rates(docs.select("source", _word_count().alias("size")), settings)
    entry_col = unique_column_name(docs, "entry")
    copy_col = unique_column_name(docs, "copy")
    n_copies = _num_copies(F.col(entry_col).rate, _uniform_draw(settings))
    with_rates = with_lookup(docs, _source_key(), rates, entry_col)
    return with_rates.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), n_copies))
    ).drop(entry_col, copy_col)


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return the sampling plan for each row: `doc_id`, `source`, `size`, its source's
    `source_size`, `target` and `rate`, and the number of `copies` to emit.

    Sizes are full-text word counts, or 0 for null text. Null is treated as a regular source. A
    source with no words has rate 0. The random draw depends only on the seed, id and text, so
    results are reproducible and duplicate rows each get the same number of copies.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _word_count().alias("size"),
        _uniform_draw(settings).alias("draw"),
    )
    doc_sizes = checkpoint_to_parquet(doc_sizes)
    with_rates = with_lookup(
        doc_sizes, _source_key(), source_rates(doc_sizes, settings), "entry"
    )
    n_copies = _num_copies(F.col("entry.rate"), F.col("draw"))
    return with_rates.select(
        "doc_id", "source", "size", "entry.*", n_copies.alias("copies")
    )


def source_rates(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's `source_size`, `target` and `rate` from rows of `source` and `size`.

    The sources stay distributed, so this scales to high-cardinality keys such as web domains.
    """
    totals = checkpoint_to_parquet(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked, _ = with_global_row_number(totals, "source", F.xxhash64("source"), "rank")
    weight_index = (F.col("rank") % len(settings.weights)).cast("int")
    sources = checkpoint_to_parquet(
        ranked.select(
            _source_key().alias("source_key"),
            "source_size",
            F.get(array_literal(settings.weights, "double"), weight_index).alias(
                "weight"
            ),
            (F.col("source_size") * settings.max_repeats).alias("ceiling"),
        )
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, settings.budget), "ceiling"
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit weight by water-filling the remaining budget over uncapped sources."""
    level = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (total_words * budget - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source")


def _uniform_draw(settings: MixSettings) -> Column:
    return hash_to_unit_interval(F.xxhash64(F.lit(settings.seed), "doc_id", "text"))


def _num_copies(rate: Column, draw: Column) -> Column:
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
