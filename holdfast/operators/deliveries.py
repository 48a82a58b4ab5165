"""Parse and audit raw CSV deliveries, and split a table into new delivery batches.

Unless stated otherwise, ``files_df`` has the columns ``file_path, file_text``. Lines are split and
numbers parsed by explicit rules, because Spark's CSV parser accepts numbers such as 'NaN' and
fails on lines with too many fields.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    isnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructType

from holdfast.functions.numbers import parse_decimal, parse_integer
from holdfast.operators.ordering import add_row_numbers
from holdfast.schema import RECORD_SCHEMA
from holdfast.sources.storage import HIDDEN_PREFIXES

DELIVERY_ROWS = 50

# Matches a field and its trailing comma: double-quoted (with inner quotes doubled) or unquoted.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_NUMBER_PARSERS = {IntegerType(): parse_integer, DoubleType(): parse_decimal}


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner_text = substr(field, lit(2), length(field) - 2)
        unescaped = replace(inner_text, lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_lines(lines_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse the ``line`` column of a batch or stream into the schema's columns and ``malformed``.

    Fields map to columns by position. Missing and empty fields become null; extra ones are dropped.
    A line is malformed if it has the wrong number of fields or a number that doesn't parse.
    """
    fields = col("_fields")
    string_cols = {}
    numeric_cols = {}
    error_conditions = [size(fields) != len(schema)]
    for position, column in enumerate(schema):
        text = get(fields, position)
        if parse := _NUMBER_PARSERS.get(column.dataType):
            text = trim(text)
            numeric_cols[column.name] = parse(col(column.name))
            error_conditions.append((text != "") & isnull(column.name))
        string_cols[column.name] = when(text != "", text)
    return (
        lines_df.withColumn("_fields", _split_fields(col("line")))
        .withColumns(string_cols)
        .withColumns(numeric_cols)
        .withColumn("malformed", reduce(operator.or_, error_conditions))
        .drop("_fields")
    )


def _is_hidden() -> Column:
    file_name = substring_index("file_path", "/", -1)
    return substring(file_name, 1, 1).isin(*HIDDEN_PREFIXES)


def _non_blank_lines() -> Column:
    """Return a file's non-blank lines, or null for marker and hidden files."""
    lines = F.filter(split("file_text", r"\r?\n"), lambda line: trim(line) != "")
    return when(~_is_hidden(), lines)


def _record_lines(files_df: DataFrame) -> DataFrame:
    """Return each file's data lines, always treating the first non-blank line as the header."""
    lines_df = files_df.select(
        "file_path", posexplode(_non_blank_lines()).alias("position", "line")
    )
    return lines_df.filter(col("position") > 0).drop("position")


def parse_files(files_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse files into one row per record, including malformed and duplicate records."""
    return parse_lines(_record_lines(files_df), schema).drop("line")


def _validate_lines(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each line with its validation flags. An empty file yields one row with a null line."""
    bad_header = get("lines", 0) != ",".join(schema.names)
    lines_df = (
        files_df.select("file_path", _non_blank_lines().alias("lines"))
        .withColumn("bad_header", bad_header)
        .select(
            "file_path",
            "bad_header",
            posexplode_outer("lines").alias("position", "line"),
        )
    )
    return parse_lines(lines_df, schema).select(
        *lines_df.columns, (col("malformed") & (col("position") > 0)).alias("malformed")
    )


def audit_files(files_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Return each file's ``file_status`` with its total and malformed record counts."""
    status = (
        when(_is_hidden(), "ignored")
        .when(isnull("bad_header"), "empty")
        .when(col("bad_header"), "bad_header")
        .when(col("n_malformed") > 0, "bad_lines")
        .otherwise("ok")
    )
    return (
        _validate_lines(files_df, schema)
        .groupBy("file_path", "bad_header")
        .agg(
            count_if(col("position") > 0).alias("n_records"),
            count_if("malformed").alias("n_malformed"),
        )
        .select("file_path", status.alias("file_status"), "n_records", "n_malformed")
    )


def quarantined_lines(
    files_df: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Return lines that would be scored incorrectly: malformed or in a file with a bad header.

    ``line_no`` is the 1-based line number within the file, excluding blank lines.
    """
    reason = when(col("bad_header"), "bad_header").otherwise("malformed")
    return (
        _validate_lines(files_df, schema)
        .filter(col("bad_header") | col("malformed"))
        .withColumns({"line_no": col("position") + 1, "reason": reason})
        .select("file_path", "line_no", "reason", "line")
    )


def inferred_types(
    files_df: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Count the files in which each column would be inferred as int, double or string."""
    type_widening_order = lit(["int", "double", "string"])
    padded = concat(_split_fields(col("line")), array_repeat(lit(""), len(schema)))
    fields = F.slice(padded, 1, len(schema))
    field = col("field")
    type_no = (
        when(parse_integer(field).isNotNull(), 0)
        .when(parse_decimal(field).isNotNull(), 1)
        .when(field != "", 2)
    )
    return (
        _record_lines(files_df)
        .select("file_path", posexplode(fields).alias("position", "field"))
        .groupBy("file_path", "position")
        .agg(coalesce(F.max(type_no), lit(2)).alias("type_no"))
        .groupBy(
            get(lit(schema.names), "position").alias("column_name"),
            get(type_widening_order, "type_no").alias("inferred_type"),
        )
        .agg(count("*").alias("n_files"))
    )


def assign_deliveries(
    records_df: DataFrame, rows_per_delivery: int = DELIVERY_ROWS
) -> DataFrame:
    """Assign a consecutive ``delivery_no`` to fixed-size batches; only the last may be smaller."""
    if rows_per_delivery < 1:
        raise ValueError(
            f"a delivery must hold at least one row, got {rows_per_delivery}"
        )
    delivery_no = call_function("div", col("_row_no"), lit(rows_per_delivery))
    numbered_df = add_row_numbers(records_df, "_row_no")
    return numbered_df.select(delivery_no.alias("delivery_no"), *records_df.columns)


def batch_name(delivery_no: Column) -> Column:
    return format_string("batch_%04d", delivery_no).alias("batch_name")
