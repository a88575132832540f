"""Strict parsers for string columns. Invalid values become null instead of failing the job.

Spark's built-in casts are too lenient for table constraints (they accept ``NaN``, non-ASCII digits and
``2024-1``) and too strict for supplier files (they reject ``12.0`` as an integer).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
EXPONENT = r"[eE][+-]?[0-9]++"

# Numbers with up to this many significant digits round-trip through a double.
_MAX_DOUBLE_DIGITS = 15


def quoted(name: str) -> str:
    """Backtick-quote a column name so that any characters are safe in SQL and in ``col``."""
    return "`" + name.replace("`", "``") + "`"


def parse_number(column: str, data_type: DataType) -> Column:
    """Parse an ASCII decimal, rounding half away from zero to the type's scale with no intermediate double."""
    text = f"trim({quoted(column)})"
    target_type = data_type.simpleString()
    intermediate_type = (
        "decimal(20,0)" if isinstance(data_type, IntegralType) else target_type
    )
    value = f"try_cast(try_cast({text} AS {intermediate_type}) AS {target_type})"
    if not isinstance(data_type, (DecimalType, IntegralType)):
        return expr(
            rf"CASE WHEN {text} RLIKE r'^{MANTISSA}(?:{EXPONENT})?\z' THEN {value} END"
        )
    # An extreme exponent would make the decimal cast build a number with a billion digits.
    magnitude = f"abs(try_cast({text} AS double))"
    return expr(rf"""
        CASE WHEN {text} RLIKE r'^{MANTISSA}\z' THEN {value}
             WHEN {text} RLIKE r'^{MANTISSA}{EXPONENT}\z'
             THEN CASE WHEN {magnitude} < 1e-40 THEN CAST(0 AS {target_type}) WHEN {magnitude} < 1e40 THEN {value} END
        END""")


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    text = f"trim({quoted(column)})"
    pattern = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS date) END"
    )


def parse_timestamp(column: str) -> Column:
    """Parse an ISO timestamp with an explicit UTC offset and at most microsecond precision."""
    text = f"trim({quoted(column)})"
    pattern = (
        r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
    )
    return expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS timestamp) END"
    )


def to_fraud_flag(column: str, missing: bool | None = None) -> Column:
    """Parse case-insensitive ``true``/``false`` or a number (non-zero is true), falling back to ``missing``."""
    text = f"trim(CAST({quoted(column)} AS string))"
    flag = expr(rf"""
        CASE WHEN {text} RLIKE r'^{MANTISSA}(?:{EXPONENT})?\z' THEN {text} RLIKE r'^[-+.0]*+[1-9]'
             WHEN {text} RLIKE r'^(?i:true|false)\z' THEN try_cast({text} AS boolean)
        END""")
    return flag if missing is None else coalesce(flag, lit(missing))


def null_if_too_long(column: str, max_length: int) -> Column:
    """Return the string unchanged, or null if it exceeds ``max_length`` code points."""
    return expr(
        f"CASE WHEN length({quoted(column)}) <= {max_length} THEN {quoted(column)} END"
    )


def parse_as(column: str, data_type: DataType) -> Column:
    """Convert a string column using the parser for ``data_type``."""
    if isinstance(data_type, StringType):
        return col(quoted(column))
    if isinstance(data_type, BooleanType):
        return to_fraud_flag(column)
    if isinstance(data_type, DateType):
        return parse_date(column)
    if isinstance(data_type, TimestampType):
        return parse_timestamp(column)
    return parse_number(column, data_type)


def parse_lossless(column: str, data_type: DataType) -> Column:
    """Parse like ``parse_as``, but also return null for numbers that would be rounded or lose leading zeros."""
    value = parse_as(column, data_type)
    text = trim(quoted(column))
    if not isinstance(data_type, NumericType):
        return value
    is_lossless = (
        fits_double(column)
        if isinstance(data_type, DoubleType)
        else _significant_digits(text) == _significant_digits(value)
    )
    return when(~text.rlike("^0[0-9]") & is_lossless, value)


def fits_double(column: str) -> Column:
    """Check whether a numeric string can be cast to a double without losing precision.

    Values with 16 or more integer digits, such as card numbers, are always rejected.
    """
    text = trim(quoted(column))
    value = text.try_cast("double")
    digits = _significant_digits(text)
    return (
        when((length(text) <= _MAX_DOUBLE_DIGITS) & ~text.rlike("[eE]"), True)
        .when(text.rlike(f"^[+-]?[0-9]{{{_MAX_DOUBLE_DIGITS + 1}}}"), False)
        .when(
            (length(digits) <= _MAX_DOUBLE_DIGITS)
            & F.abs(value).between(1e-300, 1e300),
            True,
        )
        .otherwise(digits == _significant_digits(value))
    )


def _significant_digits(number: Column) -> Column:
    """Extract a number's significant digits as a string."""
    return btrim(regexp_replace(number.cast("string"), r"[eE].*|[+.-]", ""), lit("0"))
