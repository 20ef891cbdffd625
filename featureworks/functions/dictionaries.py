"""Decode dictionaries into map columns and join them by key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions import json_text
from featureworks.functions.once import bind

_MAP_TYPE = "map<string,string>"


def decode_dictionary(value: Column) -> Column:
    """Decode a value parsed from marked JSON into a map with marked strings, or null if it is not a dictionary.

    The value may be a JSON object, or a string containing a JSON object or a Python dict literal.
    Duplicate keys keep their last value.
    """
    text = F.btrim(json_text.unmark(value), F.lit(json_text.WHITE_SPACE))
    from_string = F.coalesce(
        json_text.parse_marked(json_text.mark_strings(text), _MAP_TYPE),
        json_text.parse_python_literal(text, _MAP_TYPE),
    )
    from_object = F.from_json(value, _MAP_TYPE)
    decoded = F.when(json_text.is_json_string(value), from_string).when(
        value.startswith("{"), from_object
    )
    return bind(decoded, _deduplicate_map_keys)


def pair_by_key(left: Column, right: Column) -> Column:
    """Full outer join two maps by key into an array of ``(left, right)`` structs, with null for missing values."""
    zipped = F.arrays_zip(
        F.map_values(left).alias("left"), F.map_values(right).alias("right")
    )
    joined = F.map_zip_with(
        left, right, lambda _, v1, v2: F.struct(v1.alias("left"), v2.alias("right"))
    )
    return F.when(F.map_keys(left) == F.map_keys(right), zipped).otherwise(
        F.map_values(joined)
    )


def subtract_by_key(left: Column, right: Column) -> Column:
    """Return ``(key, value)`` entries of ``left`` whose key is not in ``right``. Null-valued keys count as present."""
    entries = F.transform_values(
        left, lambda key, value: F.struct(key.alias("key"), value.alias("value"))
    )
    right_keys = F.map_from_arrays(F.map_keys(right), F.map_keys(right))
    return F.array_compact(
        F.map_values(
            F.map_zip_with(
                entries, right_keys, lambda _, entry, key: F.when(key.isNull(), entry)
            )
        )
    )


def _deduplicate_map_keys(parsed: Column) -> Column:
    """Keep the last entry for each key. ``from_json`` retains duplicates, and map functions read the first one."""

    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(entry["key"].alias("key"), position, entry.alias("entry"))

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )

    deduplicated = bind(
        F.sort_array(F.transform(F.map_entries(parsed), with_position)),
        keep_last_per_key,
    )
    has_duplicates = F.array_size(F.array_distinct(F.map_keys(parsed))) < F.size(parsed)
    return F.when(has_duplicates, F.map_from_entries(deduplicated["entry"])).otherwise(
        parsed
    )
