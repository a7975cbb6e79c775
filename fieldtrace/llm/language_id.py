"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language in descending frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.llm.rows import text_bytes
from fieldtrace.llm.words import CHUNK_BYTES, SPACE, chunk_slices, split_batches

UNDETERMINED = "und"
PROFILE_LENGTH = 300
MAX_LANGUAGES = 1000
# Texts below this score have almost no n-gram overlap with any fitted language.
MIN_SCORE = 0.1

# An n-gram of up to three code points is packed into one integer, with the last in the low bits.
POINT_BITS = 21
# A task merges its buffered n-gram counts at this size, and flushes them if at least half remain.
PENDING_COUNTS = 300_000
TEXT_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.DOTALL)


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles. `ranks[g, l]` is the rank of `grams[g]` in `languages[l]`, or -1 if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def identify(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its similarity score, given a text's n-gram counts."""
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.length]]
        gram_ids = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[gram_ids]
        in_profile = (ranks >= 0) & (self.grams[gram_ids] == profile)[:, None]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(in_profile, rank_diffs, self.length).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.length * len(profile)
        )

    def prediction(self) -> Column:
        """Return a struct column of `lang_pred` and `score`, computed from the `text` column."""
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts)
            )
            predictions = [
                self.identify(*counts)
                for chunk in chunks
                for counts in _count_ngrams(chunk)
            ]
            return pa.array(predictions, result_type)

        return F.arrow_udf(predict_language, "lang_pred string, score double")(
            text_bytes()
        )


def fit_language_profiles(
    labelled_docs: DataFrame, length: int = PROFILE_LENGTH
) -> LanguageProfiles:
    """Fit one profile per non-null `lang` from the n-gram counts of all its texts.

    Frequency ties are broken by n-gram length (shortest first), then by code point. Duplicate rows
    are all counted. A language whose texts contain no letters gets no profile.
    """
    counts = (
        labelled_docs.filter(F.col("lang").isNotNull())
        .select("lang", text_bytes().alias("text"))
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_grams = counts.select("lang", "gram", rank.alias("rank")).filter(
        F.col("rank") <= length
    )
    rows = top_grams.orderBy("lang", "rank").limit(MAX_LANGUAGES * length + 1).collect()

    languages = sorted({row.lang for row in rows})
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    language_index = {language: index for index, language in enumerate(languages)}
    grams, gram_ids = np.unique(
        np.array([row.gram for row in rows], np.int64), return_inverse=True
    )
    ranks = np.full((len(grams), len(languages)), -1, np.min_scalar_type(-length))
    for gram_id, row in zip(gram_ids, rows):
        ranks[gram_id, language_index[row.lang]] = row.rank - 1
    return LanguageProfiles(tuple(languages), grams, ranks, length)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score` columns, based only on each document's full text.

    The score is 1 minus the out-of-place distance normalized by its maximum. Ties are broken by
    language name. Null texts and texts without letters get 'und' with score 0, as do all texts
    when no profiles were fitted.
    """
    prediction = profiles.prediction()
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows for which `with_language` identifies a language scoring at least `min_score`.

    With no profiles there is nothing to score against, so only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = profiles.prediction()
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _count_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct 1-, 2- and 3-grams in ascending order, with their counts.

    Words are lowercased runs of letters. N-grams span at most one word and its surrounding spaces,
    so long texts can be counted in chunks split at whitespace, which bounds memory usage.
    """
    short_text_counts = _count_ngrams_batch(
        [text for text in texts if len(text) <= CHUNK_BYTES]
    )
    for text in texts:
        if len(text) <= CHUNK_BYTES:
            yield next(short_text_counts)
        else:
            yield _merge_counts(
                [
                    next(_count_ngrams_batch([chunk]))
                    for chunk in TEXT_CHUNK_PATTERN.findall(text)
                ]
            )


def _count_ngrams_batch(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    decoded = [text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *decoded, " "]).encode("utf-32-le"), np.uint32
    )
    translation_table = np.full(code_points.max() + 1, SPACE)
    letters = [
        code for code in np.flatnonzero(np.bincount(code_points)) if chr(code).isalpha()
    ]
    translation_table[letters] = letters
    code_points = translation_table[code_points]

    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    bigrams = first << POINT_BITS | second
    is_letter = second != SPACE
    # Zero is a sentinel for "no n-gram". Every text ends with one, and it sorts first.
    grams = np.stack(
        [
            second * is_letter,
            bigrams * (is_letter | (first != SPACE)),
            (bigrams << POINT_BITS | third) * is_letter,
        ]
    )
    for start, end in pairwise(np.cumsum([0, *(len(text) + 1 for text in decoded)])):
        distinct, counts = np.unique(grams[:, start:end], return_counts=True)
        yield distinct[1:], counts[1:]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    n_pending = 0
    for chunk in split_batches(batches):
        text_counts = _count_ngrams(chunk["text"].to_pylist())
        for language, (grams, counts) in zip(chunk["lang"].to_pylist(), text_counts):
            pending.setdefault(language, []).append((grams, counts))
            n_pending += len(grams) + 1
        if n_pending >= PENDING_COUNTS:
            pending = {
                language: [_merge_counts(partials)]
                for language, partials in pending.items()
            }
            n_pending = sum(len(grams) + 1 for ((grams, _),) in pending.values())
            if 2 * n_pending >= PENDING_COUNTS:
                yield from _emit_language_counts(pending)
                pending, n_pending = {}, 0
    yield from _emit_language_counts(pending)


def _emit_language_counts(
    pending: dict[str, list[tuple[np.ndarray, np.ndarray]]],
) -> Iterator[pa.RecordBatch]:
    for language, partials in pending.items():
        grams, counts = _merge_counts(partials)
        columns = [pa.repeat(language, len(grams)), grams, counts]
        yield pa.record_batch(columns, ["lang", "gram", "n"])


def _merge_counts(
    partials: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    counts = pa.table(
        [np.concatenate(arrays) for arrays in zip(*partials)], ["gram", "n"]
    )
    sums = (
        counts.group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by("gram")
    )
    return sums["gram"].to_numpy(), sums["n_sum"].to_numpy()
