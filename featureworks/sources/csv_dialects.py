"""CSV dialect detection and column type inference based on full file contents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.casts import read_label, read_number
from featureworks.functions.csv_text import (
    QUOTED_FIELD,
    swap_dialect,
    parse_field,
    split_fields,
    split_records,
)
from featureworks.functions.once import projection_barrier
from featureworks.sources.csv_pieces import split_csv_files

# Quoting and line ending patterns, matched against normalized CSV text after its quoted fields are emptied.
_DIALECT_PATTERNS = {
    "any_quoted": r'(?<![^,\n])"',
    "any_bare": r'[^",\r\n]',
    "any_crlf": r"\r\n",
    "any_lf": r"(?<!\r)\n",
}

_DATE = r"\d{4}-\d\d-\d\d"

# Column types mapped to the value types they accept, narrowest first. A "bit" is 0 or 1.
_COLUMN_TYPES = {
    "bigint": ("bit", "integer"),
    "double": ("bit", "integer", "number"),
    "boolean": ("bit", "truth"),
    "date": ("date",),
    "timestamp": ("date", "moment"),
}


def describe_dialects(files: DataFrame, null_placeholder: str) -> DataFrame:
    """Return one row per file and column with the detected CSV dialect and inferred column type.

    ``quoting`` is ``all``, ``some`` or ``none``, and ``line_end`` is ``LF``, ``CRLF``, ``CR``, ``mixed`` or ``none``.
    ``column_type`` is the narrowest type that fits all ``n_values`` values, excluding the ``n_missing`` that are
    empty or equal to ``null_placeholder``. ``n_numbers`` helps identify columns inferred as strings because of a
    few non-numeric values. Records with the wrong field count are skipped. An empty file yields one row with
    null columns.
    """
    file_columns = ["file_name", "dialect", *_DIALECT_PATTERNS]
    masked_text = F.regexp_replace("text", QUOTED_FIELD, '""')
    chunks = split_csv_files(files, detect_dialects=True).withColumn(
        "skeleton", masked_text
    )
    flags = {
        flag: F.col("skeleton").rlike(pattern)
        for flag, pattern in _DIALECT_PATTERNS.items()
    }
    n_columns = F.array_size(split_fields(F.col("first_record")))
    split_df = chunks.select(
        "*",
        projection_barrier(
            records=split_records(F.col("text")), n_columns=n_columns, **flags
        ),
    )
    records = split_df.select(
        *file_columns,
        "n_columns",
        "holds_header",
        F.posexplode_outer("records").alias("place", "record"),
    )
    fields = records.select(
        "*", projection_barrier(fields=split_fields(F.col("record")))
    ).filter("array_size(fields) <=> n_columns")
    cells = fields.selectExpr(
        *file_columns,
        "holds_header AND place = 0 AS in_header",
        "posexplode_outer(fields) AS (column_index, field)",
    )

    value = F.col("value")
    in_header = F.col("in_header")
    value_type = F.when(
        value.isNull() | (value == null_placeholder), "missing"
    ).otherwise(_infer_value_type(value))
    type_counts = (
        cells.withColumn(
            "value", swap_dialect(parse_field(F.col("field")), F.col("dialect"))
        )
        .groupBy(
            *file_columns,
            "column_index",
            F.when(in_header, value).alias("name"),
            F.when(~in_header, value_type).alias("kind"),
        )
        .count()
    )

    def count_cells_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    n_values = count_cells_where(F.col("kind") != "missing")
    n_compatible = {
        name: count_cells_where(F.col("kind").isin(*value_types))
        for name, value_types in _COLUMN_TYPES.items()
    }
    narrowest_type = F.coalesce(
        *(F.when(n == n_values, name) for name, n in n_compatible.items()),
        F.lit("string"),
    )
    return (
        type_counts.withColumns(
            {
                flag: F.max(flag).over(Window.partitionBy("file_name"))
                for flag in _DIALECT_PATTERNS
            }
        )
        .withColumns(
            {
                "separator": F.substring("dialect", 1, 1),
                "quote": F.substring("dialect", 2, 1),
            }
        )
        .withColumns({"quoting": _detect_quoting(), "line_end": _detect_line_ending()})
        .groupBy(
            "file_name", "separator", "quote", "quoting", "line_end", "column_index"
        )
        .agg(
            F.max("name").alias("column_name"),
            F.when(n_values > 0, narrowest_type).alias("column_type"),
            n_values.alias("n_values"),
            count_cells_where(F.col("kind") == "missing").alias("n_missing"),
            n_compatible["double"].alias("n_numbers"),
        )
    )


def _infer_value_type(value: Column) -> Column:
    integer_type = F.when(read_label(value).isNotNull(), "bit").otherwise("integer")
    numeric_type = F.when(
        value.rlike(r"^\s*[+-]?\d{1,18}\s*\z"), integer_type
    ).otherwise("number")
    is_timestamp = value.rlike(f"^{_DATE}") & value.try_cast("timestamp").isNotNull()
    return (
        F.when(read_number(value).isNotNull(), numeric_type)
        .when(read_label(value).isNotNull(), "truth")
        .when(
            is_timestamp,
            F.when(value.rlike(rf"^{_DATE}\z"), "date").otherwise("moment"),
        )
        .otherwise("text")
    )


def _detect_quoting() -> Column:
    """Detect whether all, some or none of the non-empty fields are quoted."""
    return (
        F.when(~F.col("any_quoted"), "none")
        .when(F.col("any_bare"), "some")
        .otherwise("all")
    )


def _detect_line_ending() -> Column:
    has_crlf = F.col("any_crlf")
    has_lf = F.col("any_lf")
    line_ending = F.when(F.col("dialect").endswith("\r"), "CR").when(
        has_crlf & has_lf, "mixed"
    )
    return line_ending.when(has_crlf, "CRLF").when(has_lf, "LF").otherwise("none")
