"""Parse CSV text into records, fields and values.

Fields are comma-delimited and records end in LF or CRLF. A double-quoted field may contain commas, line breaks and
doubled quotes. Backslashes are treated as literal characters, as are quotes that do not open a field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_DIALECT = ',"\n'
QUOTED_FIELD = r'(?<![^,\n])"(?:[^"]++|"")*+"'

_FIELD = rf"(?:{QUOTED_FIELD})?+[^,]*+"
_RECORD = rf'(?:[^"\r\n]++|{QUOTED_FIELD}|"|\r(?!\n))++'
_OPEN_RECORD = rf'(?:[^"\n]++|{QUOTED_FIELD}?|")*+\n?'
# Matches up to the first field-opening quote, skipping quoted fields that match the pattern passed to format().
_SKIPPED_FIELDS = r'^(?:[^"]++|(?<=[^,\n])"|{})*+'
_BYTE_ORDER_MARK = "\ufeff"


def drop_byte_order_mark(text: Column) -> Column:
    """Strip the leading byte order mark (BOM) that some spreadsheet programs write."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record that ``split_records`` would produce, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def first_record_length(text: Column) -> Column:
    """Count characters up to and including the first unquoted newline, or all characters if a quote is unclosed."""
    return F.length(F.regexp_extract(text, _OPEN_RECORD, 0))


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text contains a quoted field with no closing quote."""
    return text.rlike(_SKIPPED_FIELDS.format(QUOTED_FIELD) + '"')


def has_quoted_field(record: Column) -> Column:
    """Check whether any field is enclosed in quotes."""
    return record.rlike(f"{QUOTED_FIELD}(?![^,])")


def needs_its_quotes(record: Column) -> Column:
    """Check whether any quoted field contains a comma, a quote or a line break."""
    return record.rlike(
        _SKIPPED_FIELDS.format(r'"[^",\r\n]*+"(?!")') + f"{QUOTED_FIELD}(?![^,])"
    )


def has_broken_quotes(record: Column) -> Column:
    """Check whether any field starts with a quote but is not enclosed in quotes."""
    return record.rlike(_SKIPPED_FIELDS.format(f"{QUOTED_FIELD}(?![^,])") + '"')


def swap_dialect(text: Column, dialect: Column) -> Column:
    """Swap a dialect's delimiter, quote and line terminator with the standard ones. Swapping twice restores the text."""
    standard = F.lit(STANDARD_DIALECT)
    translated = F.call_function(
        "translate", text, F.concat(dialect, standard), F.concat(standard, dialect)
    )
    return F.when(dialect == standard, text).otherwise(translated)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def parse_field(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty, whether quoted or not."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
