"""Labels and colours for reports, charts and maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One colour per class rank: blue, orange, aqua, yellow, magenta, green, violet.
CLASS_COLORS = (
    "#3987e5",
    "#d95926",
    "#199e70",
    "#c98500",
    "#d55181",
    "#008300",
    "#9085e9",
)

# The error map uses muted grey for correct predictions and dark red to highlight errors.
CORRECT_COLOR, ERROR_COLOR = "#c4c9cc", "#a4161a"

# Abbreviated French month names, January to December.
MONTH_NAMES = (
    "jan",
    "fév",
    "mar",
    "avr",
    "mai",
    "jui",
    "jul",
    "aoû",
    "sep",
    "oct",
    "nov",
    "déc",
)


def class_color(class_rank: Column) -> Column:
    """Return the colour for a 1-based rank; null beyond the palette, as colours are not reused."""
    return F.try_element_at(F.lit(list(CLASS_COLORS)), class_rank)


def format_date_label(day: Column) -> Column:
    """Format a date as an axis label such as '14 fév'."""
    month = F.element_at(F.lit(list(MONTH_NAMES)), F.month(day))
    return F.format_string("%02d %s", F.dayofmonth(day), month)


def label_or_code() -> Column:
    return F.coalesce("culture_label", "code_cultu")


def format_legend_label() -> Column:
    """Concatenate the crop code and name, separated by a dash."""
    return F.concat("code_cultu", F.lit(" — "), label_or_code())


def format_hectares(hectares: Column) -> Column:
    """Format a decimal area as, for example, '12 345 ha', rounding half to even."""
    return F.concat(
        F.translate(F.format_number(F.bround(hectares), 0), ",", " "), F.lit(" ha")
    )


def format_deviation(actual: Column, expected: Column) -> Column:
    """Format the percentage deviation of two-decimal values, e.g. '-27 %'; null if `expected` is 0.

    Rounds half to even, using the integer remainder to detect ties exactly.
    """
    dividend = (F.abs(actual - expected) * 10_000).cast("long")
    divisor = (expected * 100).cast("long")
    quotient = F.call_function("div", dividend, divisor)
    twice_remainder = dividend % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    sign = F.when(actual < expected, "-").otherwise("+")
    return F.when(
        divisor != 0, F.format_string("%s%d %%", sign, quotient + round_up.cast("long"))
    )
