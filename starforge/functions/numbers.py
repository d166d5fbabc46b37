"""Parse numeric strings without losing precision.

A valid number is ASCII digits with an optional sign, fraction, exponent and surrounding spaces.
Spark's casts are both more lenient (`1D` is a valid double) and stricter (`2.0` is not a valid
integer), and casting through double or decimal loses precision, so integer checks and sort keys
operate on the digit strings directly.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    ltrim,
    regexp_extract,
    replace,
    rtrim,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from starforge.functions.text import fail_if_unparsed

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_SIMPLE_WHOLE_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"
_NONZERO_PATTERN = r"\A[^1-9eE]*+[1-9]"
_INT64_OVERFLOW_THRESHOLD = 1e19


def is_number(text: Column) -> Column:
    """Check whether the string is a valid number. Null input returns null."""
    return text.rlike(_NUMBER_PATTERN)


def is_plain_integer(text: Column) -> Column:
    """Check whether the string is a 64-bit integer with no fraction or exponent."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def to_double(text: Column) -> Column:
    """Parse a numeric string as a double, returning null for invalid input."""
    return when(is_number(text), text.try_cast("double"))


def whole_number(
    text: Column, integer_type: str = "bigint", strict: bool = False
) -> Column:
    """Parse an integer-valued string such as `7`, `2.0` or `1e1`.

    Input that is non-numeric, fractional or overflows `integer_type` returns null, or fails the job
    if `strict`.
    """
    if strict:
        return fail_if_unparsed(
            whole_number(text, integer_type), text, f"a whole {integer_type}"
        )

    def parse_fallback(number: Column) -> Column:
        parsed = when(
            (F.abs(number.try_cast("double")) < _INT64_OVERFLOW_THRESHOLD)
            & ~_has_fraction(number),
            number.try_cast("decimal(20,0)").try_cast(integer_type),
        )
        return when(
            is_number(number), when(number.rlike(_NONZERO_PATTERN), parsed).otherwise(0)
        )

    fast_path = substring_index(text, ".", 1).try_cast(integer_type)
    return when(text.rlike(_SIMPLE_WHOLE_NUMBER_PATTERN), fast_path).otherwise(
        _apply_without_codegen(parse_fallback, text)
    )


def integer_rejection_reason(text: Column) -> Column:
    """Classify a string rejected by `whole_number` as `not_a_number`, `fraction` or `overflow`."""

    def classify(value: Column) -> Column:
        numeric_reason = when(_has_fraction(value), "fraction").otherwise("overflow")
        return when(is_number(value), numeric_reason).otherwise("not_a_number")

    return _apply_without_codegen(classify, text)


def numeric_sort_key(text: Column) -> Column:
    """Build a sort key that orders numeric strings by exact value, at arbitrary precision."""
    digits = regexp_extract(_remove_decimal_point(text), "0*+([0-9]*+)(?:[eE ]|$)", 1)
    magnitude = length(digits) - _fraction_length(text) + _exponent(text)
    significand = rtrim(digits, lit("0"))
    # Nines' complement reverses the order; the colon sorts after all digits, so -1.5 precedes -1.
    complement = concat(translate(significand, "0123456789", "9876543210"), lit(":"))

    def build_key(sign: int, size: Column, sort_digits: Column) -> Column:
        return struct(
            lit(sign).alias("sign"), size.alias("size"), sort_digits.alias("digits")
        )

    return (
        when(~text.rlike(_NONZERO_PATTERN), build_key(0, lit(0.0), lit("")))
        .when(ltrim(text).startswith("-"), build_key(-1, -magnitude, complement))
        .when(text.isNotNull(), build_key(1, magnitude, significand))
    )


def _apply_without_codegen(
    function: Callable[[Column], Column], value: Column
) -> Column:
    """Evaluate `function(value)` without codegen, for large expressions that few rows reach.

    Spark interprets lambda bodies. Inlining the generated code for several columns would exceed the
    JVM's method size limit for JIT compilation, making every row several times slower.
    """
    return get(transform(array(value), function), 0)


def _has_fraction(nonzero_number: Column) -> Column:
    trailing_zeros = regexp_extract(
        _remove_decimal_point(nonzero_number), "[1-9](0*+)(?![0-9])", 1
    )
    return _fraction_length(nonzero_number) - length(trailing_zeros) > _exponent(
        nonzero_number
    )


def _remove_decimal_point(number: Column) -> Column:
    return replace(ltrim(number), lit("."))


def _fraction_length(number: Column) -> Column:
    return length(regexp_extract(number, r"\.([0-9]*)", 1))


def _exponent(number: Column) -> Column:
    exponent_text = regexp_extract(number, "[eE]([+-]?[0-9]+)", 1)
    return concat(exponent_text, lit(".0")).try_cast("double")
