"""Strict number parsing and exact arithmetic. Monetary values use decimals, so sums do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.functions.text import matches_fully

# At or above this magnitude, a mean overflows the result type of decimal division.
_MAX_SUMMABLE_VALUE = 1e32
# Below this magnitude, 90 trillion values scaled to thousandths can be summed without 64-bit overflow.
_LARGEST_PLAIN = 100


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of up to 18 digits, allowing surrounding spaces. Return null if invalid."""
    return F.when(
        matches_fully(text, " *[+-]?[0-9]{1,18} *"), as_column(text).try_cast("long")
    )


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse fixed-point notation as `decimal(precision, scale)`. Return null if invalid or it does not fit exactly."""
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    pattern = f" *[+-]?[0-9]{{1,{precision - scale}}}{fraction_pattern} *"
    return F.when(
        matches_fully(text, pattern),
        as_column(text).try_cast(f"decimal({precision},{scale})"),
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def line_revenue(
    unit_price: ColumnOrName = "unit_price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Compute the exact revenue of a line item."""
    return as_column(unit_price) * as_column(quantity)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step before returning a result."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def rounded_ratio(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Divide a decimal or integer `total` by `count`, rounding half away from zero.

    The result is null unless `count` is positive. Integer division avoids double rounding: decimal division rounds
    its quotient first, which can turn a near tie into a tie.
    """
    fraction = as_column(total) % 1
    return _rounded_quotient(
        as_column(total) - fraction, fraction, as_column(count), places
    )


def rounded_mean(value: ColumnOrName, places: int = 2) -> Column:
    """Compute the rounded mean of a group's finite doubles, using each value's printed decimal representation.

    A floating-point sum depends on row order and can fall on either side of a tie such as 0.125. To avoid this, the
    integer and fractional parts (up to 24 places) are summed separately and exactly. A value with a magnitude of 1e32
    or more raises an error.
    """
    value = as_column(value)
    # Fast path: sum small values with up to three decimal places as integer thousandths, far faster than as decimals.
    thousandths = F.rint(value * 1000)
    use_fast_path = (F.abs(value) < _LARGEST_PLAIN) & (thousandths / 1000 == value)
    fast_sum = F.sum(F.when(use_fast_path, thousandths.try_cast("long")).otherwise(0))
    integer_part = F.call_function("div", fast_sum, F.lit(1000))
    fraction = fast_sum % 1000 * F.lit(Decimal("0.001"))

    slow_value = F.when(~use_fast_path & is_finite(value), value)
    slow_fraction = F.coalesce(
        slow_value.try_cast("decimal(38,24)") % 1,
        slow_value.try_cast("decimal(38,6)") % 1,
    )
    integer_part += F.coalesce(
        F.sum((slow_value - slow_value % 1).try_cast("decimal(38,0)")), F.lit(0)
    )
    fraction = fraction.cast("decimal(3,3)") + F.coalesce(
        F.sum(slow_fraction), F.lit(0)
    )
    overflow_error = F.raise_error(
        f"Values from {_MAX_SUMMABLE_VALUE} on cannot be averaged exactly."
    )
    mean = _rounded_quotient(
        integer_part, fraction, F.count(finite_or_null(value)), places
    )
    return F.when(
        F.max(F.abs(slow_value)) >= _MAX_SUMMABLE_VALUE, overflow_error
    ).otherwise(mean)


def _rounded_quotient(
    integer_part: Column, fraction: Column, count: Column, places: int
) -> Column:
    """Round `(integer_part + fraction) / count` by expressing the sum in half steps of the last decimal place.

    The two parts may have different signs.
    """
    if not 0 <= places <= 6:
        raise ValueError("places must be from 0 to 6")
    scale_factor = 2 * 10**places
    half_step = F.lit(Decimal(5).scaleb(-places - 1))
    scaled_sum = integer_part.cast("decimal(38,0)") * scale_factor + F.call_function(
        "div", fraction, half_step
    )
    needs_borrow = F.signum(scaled_sum) * F.signum(fraction % half_step) < 0
    numerator = F.abs(scaled_sum) - needs_borrow.cast("int") + count
    magnitude = (numerator - numerator % (2 * count)) / (
        count.cast("decimal(20,0)") * scale_factor
    )
    # Adding zero turns -0.0 into 0.0.
    return F.when(count > 0, magnitude.cast("double") * F.signum(scaled_sum) + 0.0)
