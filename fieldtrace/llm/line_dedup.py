"""Removing runs of lines that the corpus has had before, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import unique_column_name
from fieldtrace.llm.rows import row_key
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.session import checkpoint_to_parquet

WINDOW_LINES = 3
LINE_PADDING = " \t\r\v\f"
# Two hashes, because a large corpus has enough windows for some to share 64 bits by chance.
WINDOW_KEY = ("hash_a", "hash_b")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """All rows, with repeated passages cut from `text`, and with `n_lines` and `n_removed`.

    Lines end at a line feed and are compared without the white space around them. A window is
    `window_lines` consecutive lines, not counting blank ones. Its first occurrence is the one with
    the smallest `doc_id` (null first), then the earliest in that text. Every line from the start
    to the end of any later occurrence goes, even if a first occurrence overlaps it.

    A text with too few lines for a window stays as it is, and a null text stays null with no
    lines. A text may lose every line and become empty. Rows equal in id and text are one document
    and get the same result. The work is linear in a text's length.
    """
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    windows = checkpoint_to_parquet(_hash_line_windows(docs, window_lines))
    place = F.struct("row", "first_line")
    repeated = (
        windows.groupBy(*WINDOW_KEY)
        .agg(F.min(place).alias("first_place"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    later = LookupTable(checkpoint_to_parquet(repeated), *WINDOW_KEY).join(windows)
    later = later.filter(place != F.col("first_place"))
    covered = later.select(
        "row", F.explode(F.sequence("first_line", "last_line")).alias("line")
    )

    row, cut, lines = (
        unique_column_name(docs, stem) for stem in ("row", "cut", "lines")
    )
    cuts = covered.groupBy("row").agg(F.collect_set("line")).toDF(row, cut)
    marked = LookupTable(checkpoint_to_parquet(cuts), row).join(
        docs.withColumn(row, row_key()), "left"
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    shortened = F.array_join(
        F.transform(staying, lambda line: F.get(lines, line)), "\n"
    )
    results = {
        "text": F.when(F.col(cut).isNull(), F.col("text")).otherwise(shortened),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(cut), F.lit(0)).cast("long"),
    }
    return (
        marked.withColumn(lines, _split_lines())
        .withColumns(results)
        .drop(row, cut, lines)
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Every window's `row`, hashes, `first_line` and `last_line`."""

    def numbered(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"), F.btrim(line, F.lit(LINE_PADDING)).alias("content")
        )

    def window(start: Column) -> Column:
        members = F.slice("filled", start, window_lines)
        return F.struct(
            F.xxhash64(members["content"]).alias("hash_a"),
            F.xxhash64(F.lit(1), members["content"]).alias("hash_b"),
            F.get("filled", start - 1)["number"].alias("first_line"),
            F.get("filled", start + window_lines - 2)["number"].alias("last_line"),
        )

    filled = F.filter(
        F.transform(_split_lines(), numbered), lambda line: line["content"] != ""
    )
    n_windows = F.array_size("filled") - window_lines + 1
    starts = F.when(n_windows > 0, F.sequence(F.lit(1), n_windows))
    lines = docs.select(row_key().alias("row"), filled.alias("filled"))
    return lines.select("row", F.inline(F.transform(starts, window)))
