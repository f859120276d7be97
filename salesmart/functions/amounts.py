"""Monetary arithmetic. Sums and comparisons are exact; only ratios are cast to double."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll totals up to a coarser grain."""
    return [F.sum(column).alias(column) for column in columns]


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if there are no non-null values."""
    amount = _to_column(amount)
    return coalesce(
        F.sum(amount if condition is None else when(condition, amount)), lit(0)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0.

    Both operands are cast first because Spark rounds high-precision decimal division to six places.
    """
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def is_below_share(part: Column | str, whole: Column | str, share: float) -> Column:
    """Check whether ``part < share * whole``, cross-multiplying to avoid rounding errors at the threshold."""
    fraction = Fraction(str(share))
    return (
        _to_column(part) * fraction.denominator < _to_column(whole) * fraction.numerator
    )


def expected_line_total(
    unit_price: Column | str, discount: Column | str, quantity: Column | str
) -> Column:
    """Compute price * (1 - discount) * quantity, rounded once to six decimal places (HALF_UP)."""
    # This product fits in a decimal without precision loss. Multiplying by the price first would round twice.
    charged_units = (1 - _to_column(discount)) * _to_column(quantity)
    return F.round(_to_column(unit_price) * charged_units, MONEY.scale).cast(MONEY)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
