"""Parse null markers, numbers and dates from the string cells of collected files."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    regexp_replace,
    substring,
    when,
)

# Strings treated as null in a stage file. The entire cell must match exactly.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME_SUFFIX_PATTERN = rf"[ T]{_TIME_PATTERN}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
_US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"


def is_full_match(cell: Column, pattern: str) -> Column:
    """Check whether the entire cell matches. Unlike ``$``, this rejects a trailing newline."""
    return cell.rlike(rf"\A(?:{pattern})\z")


def missing_to_null(cell: Column) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this is pushed down to scans."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def parse_number(cell: Column) -> Column:
    """Parse a number such as ``4`` or ``-1.5``; return null for ``five``, ``4/5`` or ``1e3``."""
    return when(is_full_match(cell, _NUMBER_PATTERN), cell.try_cast("double"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation so that :func:`parse_number` can read it back."""
    text = number.cast("string")
    plain_decimal = call_function("format_number", number, lit("0.0" + "#" * 330))
    return when(text.contains("E"), plain_decimal).otherwise(text)


def parse_date(cell: Column) -> Column:
    """Parse the date from an ISO date, an ISO timestamp or ``MM/dd/yyyy``; otherwise return null.

    The date is extracted as written, so neither a UTC offset nor the session time zone shifts it.
    """
    iso_date = when(
        is_full_match(cell, f"{_ISO_DATE_PATTERN}({_TIME_SUFFIX_PATTERN})?"),
        substring(cell, 1, 10),
    ).when(
        is_full_match(cell, _US_DATE_PATTERN),
        regexp_replace(cell, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return iso_date.try_cast("date")


def classify_date_format(cell: Column, parsed_date: Column) -> Column:
    """Classify the format of a date cell, given its ``parsed_date`` from :func:`parse_date`."""
    return (
        when(missing_to_null(cell).isNull(), "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(cell.contains("/"), "slash")
        .when(cell.contains(":"), "timestamp")
        .otherwise("day")
    )


def parse_timestamp(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone; return null if invalid."""
    return when(
        is_full_match(cell, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"),
        cell.try_cast("timestamp_ntz"),
    )
