"""Null-preserving expressions for parsing, casting, rounding and formatting numbers."""

from personmonth.functions.text import matches

_TWO_OR_MORE_DIGITS = "[0-9]{2,}+"


def is_int64(number: str) -> str:
    """Check whether a double is an integer in int64 range. A plain cast would truncate silently."""
    limit = float(2**63)
    return (
        f"({number} = rint({number}) AND {number} >= {-limit} AND {number} < {limit})"
    )


def parse_survey_number(cell: str) -> str:
    """Parse a survey cell as a bigint, from its numeric value or text of two or more digits.

    Suppression markers such as ``*`` and ``#``, and any other text, return null.
    """
    return f"""CASE
        WHEN {cell}.number IS NOT NULL THEN try_cast({cell}.number AS bigint)
        WHEN {matches(f"{cell}.text", _TWO_OR_MORE_DIGITS)} THEN try_cast({cell}.text AS bigint)
    END"""


def is_invalid_survey_number(cell: str) -> str:
    """Check whether a survey cell is fractional or overflows bigint. Never returns null."""
    is_numeric_text = matches(
        f"{cell}.text", rf"{_TWO_OR_MORE_DIGITS}|[0-9]++\.[0-9]++"
    )
    return f"""CASE
        WHEN {cell}.number IS NOT NULL THEN NOT {is_int64(f"{cell}.number")}
        WHEN {is_numeric_text} THEN try_cast({cell}.text AS bigint) IS NULL
        ELSE false
    END"""


def parse_year(text: str) -> str:
    """Parse exactly four digits as an int; return null for anything else, such as ``2015p``."""
    return _parse(text, "[0-9]{4}", "int")


def parse_integer(text: str) -> str:
    """Parse digits with an optional minus sign as a bigint; return null otherwise."""
    return _parse(text, "-?[0-9]++", "bigint")


def parse_decimal(text: str) -> str:
    """Parse digits with an optional minus sign and fraction as a double; return null otherwise."""
    return _parse(text, r"-?[0-9]++(?:\.[0-9]++)?", "double")


def _parse(text: str, pattern: str, data_type: str) -> str:
    return (
        f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS {data_type}) END"
    )


def strict_cast(value: str, data_type: str) -> str:
    """Cast a value and fail the job if it cannot be converted, regardless of ANSI mode."""
    error_expr = f"raise_error({cast_error_message(value, data_type)})"
    return f"if({value} IS NULL, NULL, coalesce(try_cast({value} AS {data_type}), {error_expr}))"


def cast_error_message(value: str, data_type: str) -> str:
    """Return the error message for a failed cast, or null if the value is null."""
    return f"concat('cannot read as {data_type}: ', string({value}))"


def floor_at_zero(value: str) -> str:
    """Clamp negative values to 0. Preserves nulls, which ``greatest`` would turn into 0."""
    return f"if({value} < 0, 0, {value})"


def round_half_even(amount: str) -> str:
    """Round to the nearest integer, ties to even. Spark's ``round`` rounds ties away from zero."""
    return f"try_cast(rint({amount}) AS bigint)"


def format_currency(dollars: str) -> str:
    """Format whole dollars as ``$18,204`` or ``-$950``, regardless of locale."""
    return f"concat(if({dollars} < 0, '-$', '$'), replace(format_number({dollars}, 0), '-', ''))"


def parse_currency(text: str) -> str:
    """Parse :func:`format_currency` output, allowing space padding and failing on other text."""
    is_currency = matches(text, r" *-?\$[0-9]{1,3}(?:,[0-9]{3})* *")
    return f"""CASE
        WHEN {is_currency} THEN {strict_cast(f"translate({text}, ' $,', '')", "bigint")}
        WHEN {text} IS NOT NULL THEN raise_error(concat('not an amount of dollars: ', {text}))
    END"""
