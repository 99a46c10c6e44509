"""Parse CSV lines into order records.

Input rows have ``file_name``, ``line_no`` and ``line`` columns, whether they come from a
folder (see ``csv_files``) or from an archive table. Line 1 of each file is the header.
A quote inside an unquoted value makes the line malformed, unless ``bare_quotes`` allows it as a literal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from tillhouse.functions.csv_fields import field_value, is_valid_record, split_fields
from tillhouse.functions.parsing import fold_label, parse_integer, parse_number
from tillhouse.operators.joins import lookup
from tillhouse.schemas import FILE_LINES_SCHEMA, TEXT_ORDER_SCHEMA, TYPED_ORDER_SCHEMA
from tillhouse.storage.workspace import materialize

OK = "ok"
BAD_VALUE = "bad_value"
MALFORMED = "malformed"
# Ordered from narrowest to widest type.
_PARSERS = {
    "bigint": parse_integer,
    "double": parse_number,
    "string": lambda text: text,
}
INFERRED_TYPES = tuple(_PARSERS)


def text_records(
    lines: DataFrame, schema: StructType = TEXT_ORDER_SCHEMA, bare_quotes: bool = False
) -> DataFrame:
    """Parse well-formed data lines into string fields by position, preserving other columns."""
    well_formed = _drop_headers(lines).filter(
        is_valid_record(col("line"), len(schema), bare_quotes)
    )
    tokenized = well_formed.withColumn(
        "_fields", split_fields(col("line"), bare_quotes)
    )
    return tokenized.select(*lines.drop("line").columns, *_by_position(schema))


def malformed_lines(
    lines: DataFrame, schema: StructType = TEXT_ORDER_SCHEMA, bare_quotes: bool = False
) -> DataFrame:
    """Return the data lines that ``text_records`` rejects, with their raw text."""
    return _drop_headers(lines).filter(
        ~is_valid_record(col("line"), len(schema), bare_quotes)
    )


def typed_records(
    lines: DataFrame, schema: StructType = TYPED_ORDER_SCHEMA
) -> DataFrame:
    """Parse every data line into the schema's types and add a ``status`` column.

    Malformed lines have null fields. A value that can't be cast becomes null and marks the line
    as ``bad_value``. ``raw_line`` holds the original text when the status is not ``ok``.
    """
    line = col("line")
    tokenized = _drop_headers(lines).withColumn(
        "_fields", when(is_valid_record(line, len(schema)), split_fields(line))
    )
    untyped = tokenized.select(
        *lines.columns,
        col("_fields").isNull().alias("_malformed"),
        *_by_position(schema),
    )

    numeric_fields = [
        field for field in schema if field.dataType in (LongType(), DoubleType())
    ]
    typed = cast_numeric_fields(
        untyped.withColumns(
            {f"_text_{field.name}": col(field.name) for field in numeric_fields}
        ),
        schema,
    )
    cast_failed_sql = " OR ".join(
        f"(`_text_{field.name}` IS NOT NULL AND `{field.name}` IS NULL)"
        for field in numeric_fields
    )
    status = (
        when(col("_malformed"), MALFORMED)
        .when(expr(cast_failed_sql or "false"), BAD_VALUE)
        .otherwise(OK)
    )
    return typed.withColumn("status", status).select(
        "file_name",
        "line_no",
        *schema.names,
        "status",
        when(col("status") != OK, line).alias("raw_line"),
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the trimmed, lowercased column ``names`` of each file with a well-formed header."""
    line = col("line")
    names = transform(
        split_fields(line),
        lambda field: fold_label(coalesce(field_value(field), lit(""))),
    )
    return lines.filter((col("line_no") == 1) & is_valid_record(line)).select(
        "file_name", names.alias("names")
    )


def records_by_header(
    lines: DataFrame, schema: StructType = TEXT_ORDER_SCHEMA, bare_quotes: bool = False
) -> DataFrame:
    """Parse every data line, resolving schema fields by header name.

    Duplicate names resolve to the leftmost column, and fields missing from the header are null. If a
    line is malformed, has a different field count than its header or has no usable header, ``fits``
    is false and ``raw_line`` holds the original text. Other columns are preserved.
    """
    positions = array(
        *[array_position("names", name).cast("int") - 1 for name in schema.names]
    )
    layouts = materialize(
        parse_headers(lines).select(
            "file_name", size("names").alias("_width"), positions.alias("_at")
        )
    )
    line = col("line")
    tokenized = lookup(
        _drop_headers(lines), {"file_name": layouts}, spread_by="line_no"
    ).withColumn(
        "_fields",
        when(
            is_valid_record(line, bare_quotes=bare_quotes),
            split_fields(line, bare_quotes),
        ),
    )
    matches_header = coalesce(array_size("_fields") == col("_width"), lit(False))
    values = [
        when(col("fits"), field_value(expr(f"get(_fields, _at[{index}])"))).alias(name)
        for index, name in enumerate(schema.names)
    ]
    raw_line = when(~col("fits"), line).alias("raw_line")
    return tokenized.withColumn("fits", matches_header).select(
        *lines.drop("line").columns, *values, "fits", raw_line
    )


def parse_records(
    lines: DataFrame, by_position: bool = False, bare_quotes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse data lines and return the string-typed records and the rejected lines.

    Fields are resolved by each file's header names, or in the standard order if ``by_position`` is set.
    """
    if by_position:
        rejects = malformed_lines(lines, bare_quotes=bare_quotes)
        return text_records(lines, bare_quotes=bare_quotes), rejects.select(
            FILE_LINES_SCHEMA.names
        )
    parsed = records_by_header(lines, bare_quotes=bare_quotes)
    rejects = parsed.filter("NOT fits").withColumnRenamed("raw_line", "line")
    return parsed.filter("fits").drop("fits", "raw_line"), rejects.select(
        FILE_LINES_SCHEMA.names
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column position.

    Values are aggregated by field count before the join to the headers, which avoids a row-level
    join on large files.
    """
    line, value = col("line"), col("value")
    # With a non-outer explode, Spark would infer a filter that splits every line two more times.
    values = (
        _drop_headers(lines)
        .filter(is_valid_record(line))
        .select("file_name", split_fields(line).alias("fields"))
        .select(
            "file_name",
            size("fields").alias("width"),
            posexplode_outer("fields").alias("index", "value"),
        )
        .filter(value != "")
    )
    bigint_rank, double_rank, string_rank = range(len(INFERRED_TYPES))
    # No number starts with a character above ASCII "9", so most strings skip both regex checks.
    type_rank = (
        when(F.ascii(value) > ord("9"), string_rank)
        .when(parse_integer(value).isNotNull(), bigint_rank)
        .when(parse_number(value).isNotNull(), double_rank)
        .otherwise(string_rank)
    )
    column_stats = values.groupBy("file_name", "width", "index").agg(
        count("*").alias("filled"), F.max(type_rank).alias("widest")
    )
    header_columns = parse_headers(lines).select(
        "file_name",
        size("names").alias("width"),
        posexplode("names").alias("index", "column_name"),
    )
    inferred_type = lit(list(INFERRED_TYPES))[coalesce("widest", lit(string_rank))]
    return header_columns.join(
        column_stats, ["file_name", "width", "index"], "left"
    ).select(
        "file_name",
        (col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        zeroifnull("filled").alias("filled"),
    )


def cast_numeric_fields(
    records: DataFrame, schema: StructType = TYPED_ORDER_SCHEMA
) -> DataFrame:
    """Cast the schema's numeric fields from strings. Values that can't be cast become null."""
    numeric_fields = [
        field for field in schema if field.dataType in (LongType(), DoubleType())
    ]
    return records.withColumns(
        {
            field.name: _parse_numeric(col(field.name), field.dataType)
            for field in numeric_fields
        }
    )


def parse_inferred_values(lines: DataFrame) -> DataFrame:
    """Explode records that match their header into one row per field, cast to the column's inferred type."""
    columns = sort_array(
        collect_list(struct("position", "column_name", "inferred_type"))
    )
    layouts = materialize(
        infer_column_types(lines).groupBy("file_name").agg(columns.alias("columns"))
    )
    records = lookup(
        _drop_headers(lines).filter(is_valid_record(col("line"))),
        {"file_name": layouts},
        spread_by="line_no",
    )
    records = records.withColumn("field", split_fields(col("line")))
    zipped_fields = when(
        size("field") == size("columns"), arrays_zip("columns", "field")
    )
    cells = records.select("file_name", "line_no", inline(zipped_fields))
    cells = cells.select("file_name", "line_no", "columns.*", "field")
    values = {
        f"{name}_value": when(
            col("inferred_type") == name, parse(field_value(col("field")))
        )
        for name, parse in _PARSERS.items()
    }
    return cells.withColumns(values).drop("field")


def parse_inferred_table(lines: DataFrame) -> DataFrame:
    """Parse a single file, taking column names from its header and inferring types from all values."""
    if lines.select("file_name").distinct().limit(2).count() > 1:
        raise ValueError("types are inferred per file, so pass the lines of one")
    columns = sorted(
        infer_column_types(lines).collect(), key=lambda column: column.position
    )
    if not columns:
        raise ValueError("the file has no usable header")
    line = col("line")
    tokenized = (
        _drop_headers(lines)
        .filter(is_valid_record(line, len(columns)))
        .select(split_fields(line).alias("fields"))
    )
    values = [
        _PARSERS[column.inferred_type](field_value(get("fields", index)))
        for index, column in enumerate(columns)
    ]
    return tokenized.select(
        *(value.alias(column.column_name) for value, column in zip(values, columns))
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1")


def _by_position(schema: StructType) -> list[Column]:
    return [
        field_value(get("_fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    ]


def _parse_numeric(text: Column, data_type: DataType) -> Column:
    return parse_integer(text) if data_type == LongType() else parse_number(text)
