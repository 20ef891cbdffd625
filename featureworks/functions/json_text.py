"""Strict JSON parsing with ``from_json``.

Spark's parser silently accepts two kinds of invalid input. It coerces any value to a string when the schema asks for
one, so ``7`` and ``"7"`` are indistinguishable, and it ignores trailing content after the first value. Prefixing every
string with a marker before parsing solves both: a parsed value was a string if and only if it starts with the marker,
and an unmarked sentinel key appended to the document is reached only if the document was one complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions.once import bind

# A space is safe to insert after every quote because it is ignored after a closing quote. It also sorts before the
# first character of any other JSON value.
STRING_MARKER = " "
WHITE_SPACE = " \t\n\x0b\f\r"

# The closing quote is optional so that a truncated string is scanned once, not once per quote it contains.
_REST_OF_DOUBLE_QUOTED = r'(?:[^"\\]++|\\.)*+"?'
_REST_OF_SINGLE_QUOTED = r"(?:[^'\\]++|\\.)*+'?"
_BARE_INTEGER_KEY = r"(?<=[{,\s])-?(?:0|[1-9]\d*+)(?=\s*:)"
_PARSER_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxStringLen": str(2**31 - 1),
}


def mark_strings(text: Column) -> Column:
    """Prefix every key and string value in JSON text with ``STRING_MARKER``."""
    # After rewriting escaped backslashes and quotes as Unicode escapes, every remaining quote delimits a string.
    normalized = F.replace(
        F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022")
    )
    return F.replace(
        F.when(text.contains('\\"'), normalized).otherwise(text),
        F.lit('"'),
        F.lit(f'"{STRING_MARKER}'),
    )


def is_json_string(value: Column) -> Column:
    """Check whether a value parsed from marked text was a JSON string."""
    return value.startswith(STRING_MARKER)


def all_json_strings_or_null(values: Column) -> Column:
    """Check whether an array parsed from marked text contained only strings and nulls."""
    return F.coalesce(is_json_string(F.array_max(values)), F.lit(True))


def unmark(value: Column) -> Column:
    """Strip the marker, if present, from a key or scalar parsed from marked text."""
    return F.when(
        is_json_string(value), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    ).otherwise(value)


def parse_marked(marked_json: Column, data_type: str) -> Column:
    """Parse marked text as ``data_type``. Return null unless the text is one complete value of that type."""
    return _parse_with_envelope(marked_json, data_type)["value"]


def is_json(marked_json: Column) -> Column:
    """Check whether marked text is one complete JSON value of any type."""
    return _parse_with_envelope(marked_json, "string").isNotNull()


def parse_python_literal(text: Column, data_type: str) -> Column:
    """Parse a Python literal, such as ``{0: 'a', 1: None}``, as if it were marked JSON."""
    replacements = {
        _build_unquoted_token_pattern(_BARE_INTEGER_KEY): '$1"$2"',
        _build_unquoted_token_pattern("None"): "$1null",
        r"\G((?:[^\\]++|\\[^x])*+)\\x": r"$1\\u00",
        f"(?s)(\")({_REST_OF_DOUBLE_QUOTED})|(')({_REST_OF_SINGLE_QUOTED})": f"$1$3{STRING_MARKER}$2$4",
    }
    for pattern, replacement in replacements.items():
        text = F.regexp_replace(text, pattern, replacement)
    return _parse_with_envelope(text, data_type, allow_single_quotes=True)["value"]


def _build_unquoted_token_pattern(token: str) -> str:
    """Build a regex that captures the next unquoted ``token`` in group 2 and the preceding text in group 1."""
    return rf"""(?s)\G((?:"{_REST_OF_DOUBLE_QUOTED}|'{_REST_OF_SINGLE_QUOTED}|(?!{token}).)*+)({token})"""


def _parse_with_envelope(
    marked_json: Column, data_type: str, allow_single_quotes: bool = False
) -> Column:
    """Return a map with the parsed text under ``value``, or null if the text is malformed or has the wrong type."""
    parsed = F.from_json(
        F.concat(F.lit('{"envelope":{"value":'), marked_json, F.lit(',"end":null}}')),
        f"envelope map<string,{data_type}>, damage string",
        {**_PARSER_OPTIONS, "allowSingleQuotes": str(allow_single_quotes)},
    )

    def extract_valid_envelope(result: Column) -> Column:
        # The parser skips fields with syntax errors and continues, reporting them only in the corrupt record column.
        is_complete = F.map_keys(result["envelope"]) == F.lit(["value", "end"])
        return F.when(is_complete & result["damage"].isNull(), result["envelope"])

    return bind(parsed, extract_valid_envelope)
