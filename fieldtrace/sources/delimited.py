"""Semicolon-delimited UTF-8 CSV with a header, for the crop code list and user-facing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldtrace.sources.tables import require_columns

# Fields are quoted where needed, embedded quotes are doubled, and whitespace is preserved.
DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Column headers for the crop code and label in the code list.
CODE_HEADER, LABEL_HEADER = "Code", "Libellé"


def write_delimited(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV to a new directory; nulls and empty strings both become empty fields."""
    rows.write.options(**DIALECT, emptyValue="").csv(path)


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read `code_cultu` and `culture_label` from a code list, matching columns by header name."""
    options = {**DIALECT, "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    header_df = spark.read.options(**options).csv(path)
    require_columns(header_df, (CODE_HEADER, LABEL_HEADER), path)
    string_schema = StructType(
        [StructField(name, StringType()) for name in header_df.columns]
    )
    records = spark.read.options(**options).schema(string_schema).csv(path)
    return records.select(
        F.coalesce(CODE_HEADER, F.lit("")).alias("code_cultu"),
        F.nullif(F.col(LABEL_HEADER), F.lit("")).alias("culture_label"),
    )
