"""Allowing or blocking URLs by explicit rules and a logistic regression on character n-grams.

Training and scoring use built-in functions only. The weights are a constant of the plan, so judging
URLs needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.llm.rows import array_literal
from fieldtrace.session import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
# Slot 0 holds the intercept.
INTERCEPT = 0
MOMENTUM = 0.9


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, on the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The intercept, then one weight per slot of hashed n-grams."""

    weights: tuple[float, ...]

    def block_probability(self, features: Column) -> Column:
        weights = array_literal(self.weights, "double")
        logit = F.aggregate(
            features,
            F.lit(0.0),
            lambda total, x: total + F.get(weights, x["slot"]) * x["value"],
        )
        return 1 / (1 + F.exp(-logit))


def url_host() -> Column:
    """What follows the first '://' of `url` up to '/', '?' or '#', with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """What follows the host up to '?' or '#'."""
    return F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATH_PATTERN, 2)


def train_url_model(
    labelled: DataFrame,
    max_labelled: int = 20_000,
    n_slots: int = 1 << 14,
    n_steps: int = 20,
    l2: float = 0.01,
) -> UrlModel:
    """Fit the model to rows of `url` and boolean `blocked`, by Nesterov's gradient method.

    Rows with a null are left out, repeated rows count once, and of the rest at most `max_labelled`
    are used, chosen by hash. Each step is one aggregation. Without rows all weights stay 0.
    """
    usable = labelled.select("url", "blocked").dropna().distinct()
    sample = usable.orderBy(F.xxhash64("url", "blocked")).limit(max_labelled)
    features = _hashed_ngram_features(url_host(), url_path(), n_slots).alias("features")
    # One partition: the sample is bounded, and so a step needs no shuffle and sums in one order.
    examples = checkpoint_to_parquet(
        sample.select(features, F.col("blocked").cast("double"))
    ).coalesce(1)

    def slot_sums(factor: Column) -> dict[int, float]:
        terms = examples.withColumn("factor", factor).select(
            "factor", F.inline("features")
        )
        return dict(terms.groupBy("slot").agg(F.expr("sum(factor * value)")).collect())

    # A bound on the loss's curvature along each slot, even while all other slots move too.
    curvature = slot_sums(
        F.aggregate("features.value", F.lit(0.0), lambda a, b: a + b) / 4
    )
    weights, ahead = [0.0] * n_slots, [0.0] * n_slots
    for _ in range(n_steps if curvature else 0):
        predicted = UrlModel(tuple(ahead)).block_probability(F.col("features"))
        for slot, slope in slot_sums(predicted - F.col("blocked")).items():
            stepped = ahead[slot] - (slope + l2 * ahead[slot]) / (curvature[slot] + l2)
            ahead[slot] = stepped + MOMENTUM * (stepped - weights[slot])
            weights[slot] = stepped
    return UrlModel(tuple(weights))


def classify_urls(
    rows: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, the fitting `rule` or null, and the `verdict`.

    The longest fitting rule decides; of equally long ones, that with the longer host, then a
    blocking one. Without a rule, the model blocks above probability one half. A URL that is null or
    lacks '://' has an empty host and path, which the intercept alone judges. Each row stands for
    itself, and the work is linear in a URL's length.
    """
    host, path = F.col("host"), F.col("path")
    ruling = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    precedence = sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    )
    for rule in precedence:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        outcome = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        ruling = ruling.when(fits, outcome)

    probability = model.block_probability(
        _hashed_ngram_features(host, path, len(model.weights))
    )
    learned = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        rows.withColumns({"host": url_host(), "path": url_path()})
        .withColumn("block_probability", probability)
        .withColumns(
            {"rule": ruling["rule"], "verdict": F.coalesce(ruling["verdict"], learned)}
        )
    )


def _hashed_ngram_features(host: Column, path: Column, n_slots: int) -> Column:
    """Structs of `slot` and `value`. Host and path have length 1 each, so neither drowns out."""

    def feature(slot: Column, value: Column) -> Column:
        return F.struct(slot.cast("int").alias("slot"), value.alias("value"))

    def part(name: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
        # A lookahead finds overlapping n-grams in one sweep; substrings would each start over.
        patterns = (F.lit(f"(?s)(?=(.{{{length}}}))") for length in NGRAM_LENGTHS)
        grams = F.array_distinct(
            F.concat(*(F.regexp_extract_all(padded, p) for p in patterns))
        )

        def slot_of(gram: Column) -> Column:
            return 1 + F.pmod(F.xxhash64(F.lit(name), gram), n_slots - 1)

        def scaled(found: Column) -> Column:
            return F.transform(
                found, lambda slot: feature(slot, 1 / F.sqrt(F.size(found)))
            )

        # Passing the slots through a lambda computes them once, not once per element.
        return F.flatten(F.transform(F.array(F.transform(grams, slot_of)), scaled))

    intercept = F.array(feature(F.lit(INTERCEPT), F.lit(1.0)))
    return F.concat(intercept, part("host", host), part("path", path))
