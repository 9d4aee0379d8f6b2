"""Column expressions for monetary amounts: rounding, exact sums, percentages and report formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    replace,
    when,
)

from txrisk.schemas import MONEY_TYPE


def to_money(amount: Column) -> Column:
    """Round the decimal representation to cents, half away from zero. Return null for NaN or on overflow."""
    return amount.try_cast(MONEY_TYPE)


def is_finite(amount: Column) -> Column:
    return F.abs(amount) < float("inf")


def exact_sum(amount: Column | str) -> Column:
    """Aggregate decimal amounts into a sum, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or 0 if `total` is not positive."""
    return when(total > 0, part.cast("double") / total.cast("double") * 100).otherwise(
        0.0
    )


def format_money(amount: Column | str) -> Column:
    """Format an amount as currency, e.g. `$1,204.50` or `$-3.00`."""
    return concat(lit("$"), format_number(amount, 2))


def format_percentage(part: Column, total: Column) -> Column:
    """Format `percentage` as e.g. `97.5%`, rounding the exact double value half to even and normalising -0.0 to 0.0."""
    digits = replace(format_number(percentage(part, total), 1), lit(","))
    return concat(regexp_replace(digits, r"^-(?=0\.0$)", ""), lit("%"))
