"""Readers for daily stock price CSVs: either one file named after each symbol, or combined files with a symbol column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallymill.functions import ColumnOrName
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import (
    is_archive,
    read_columns,
    read_file_lines,
    read_lines,
    read_lines_with_header,
    read_numbered_lines,
    repartition_small_scan,
)
from tallymill.sources.validation import handle_malformed, match_once

# Maps each CSV header name to its output column and data type, in file order.
FIELDS = {
    "Date": ("trade_date", "date"),
    "Open": ("open_price", "double"),
    "High": ("high_price", "double"),
    "Low": ("low_price", "double"),
    "Close": ("close_price", "double"),
    "Volume": ("volume", "bigint"),
}
HEADER = ",".join(FIELDS)
RECORD_COLUMNS = [column for column, _ in FIELDS.values()]

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_PRICE = r"(?:\d{1,18}(?:\.\d+)?)?"
_VOLUME = r"\d{0,18}"
_FIELD = r'"(?:[^"]|"")*+"|[^,"]*'
_FIRST_FIELD = rf"\A(?:{_FIELD}),"
_RECORD = (
    r"\A"
    + ",".join(
        f'(?:{pattern}|"{pattern}")' for pattern in (_DATE, *[_PRICE] * 4, _VOLUME)
    )
    + r"\z"
)
# Candidate types for schema inference on extra columns, narrowest first.
_INFERABLE_TYPES = ("bigint", "double", "date", "string")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with the same header. Without a schema, an extra pass infers the column types.

    A mismatched header fails the read, whereas by default Spark would map the columns by position.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
    )


def extract_symbol(file_name: ColumnOrName) -> Column:
    """Extract the stock symbol from a file name: ``ACME.csv`` and ``ACME-12.csv.gz`` both give ``ACME``."""
    return regexp_replace(file_name, r"(?i)(?:-\d+)?\.csv(?:\.\w+)?\z", "")


def read_price_lines(
    spark: SparkSession, path: str, numbered: bool = True
) -> DataFrame:
    """Read ``(line_id, file_name, symbol, line)`` from price files or a Parquet archive of their lines.

    If ``numbered`` is false, text files are read in a single pass and ``line_id`` is omitted.
    """
    if is_archive(path):
        return repartition_small_scan(
            read_columns(spark, path, SCHEMAS["stock_csv_lines"])
        )
    lines = (
        read_numbered_lines(spark, path) if numbered else read_file_lines(spark, path)
    )
    return lines.withColumn("symbol", extract_symbol("file_name"))


def read_combined_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(symbol, line)`` from multi-symbol files whose lines start with an extra ``Symbol`` field.

    The field is stripped from ``line``. This layout avoids the small files problem when there are many symbols.
    """
    first_field = F.col("first")
    symbol = _unquote(left(first_field, length(first_field) - 1))
    return (
        read_lines(spark, path)
        .withColumn("first", match_once("line", _FIRST_FIELD))
        .select(
            symbol.alias("symbol"),
            coalesce(substr("line", length(first_field) + 1), "line").alias("line"),
        )
    )


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines at any position, then add ``is_valid`` and the typed columns.

    A valid line has six fields, optionally double-quoted: a valid ``yyyy-MM-dd`` date, four plain decimal
    prices and an integer volume. An empty price or volume is null. On an invalid line all six are null.
    """
    fields = F.col("_fields")
    is_valid_date = get(fields, 0).try_cast("date").isNotNull()
    typed_cols = {
        column: when(
            F.col("is_valid"), nullif(get(fields, index), lit("")).try_cast(data_type)
        )
        for index, (column, data_type) in enumerate(FIELDS.values())
    }
    return (
        lines.where(F.col("line") != HEADER)
        .withColumn("_fields", match_once("line", _RECORD))
        .withColumn("_fields", split(replace(fields, lit('"'), lit("")), ","))
        .withColumn("is_valid", is_valid_date)
        .withColumns(typed_cols)
        .drop("_fields")
    )


def parse_price_records(lines: DataFrame) -> DataFrame:
    """Parse price lines and drop malformed records."""
    return handle_malformed(parse_price_lines(lines))


def read_prices_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read ``symbol`` and the typed columns from files with differing schemas, using each file's own header.

    A line is skipped unless its field count matches the header and any standard price fields it has are valid for
    :func:`parse_price_lines`. Missing columns are null. Extra columns, such as ``Adj Close``, are appended with
    inferred types. Without a ``Symbol`` column, the symbol comes from the file name. A file with no ``Date`` field
    in its first line contributes no rows or columns.
    """
    lines, headers = read_lines_with_header(spark, path)
    extra_names = sorted(
        _collect_column_names(headers)
        - {"", "Symbol", "symbol", *FIELDS, *RECORD_COLUMNS}
    )

    def get_field(name: str) -> Column:
        return get("fields", (array_position("names", name) - 1).cast("int"))

    names_and_fields = struct(
        _split_fields("header").alias("names"), _split_fields("line").alias("fields")
    )
    well_formed_df = lines.select("file_name", inline(array(names_and_fields))).where(
        size("names") == size("fields")
    )
    records = parse_price_records(
        well_formed_df.select(
            coalesce(get_field("Symbol"), extract_symbol("file_name")).alias("symbol"),
            array_join(array(*map(get_field, FIELDS)), ",", "").alias("line"),
            array(*[nullif(get_field(name), lit("")) for name in extra_names]).alias(
                "further"
            ),
        )
    )
    extra_cols = [get("further", index) for index in range(len(extra_names))]
    extra_types = (
        records.agg(*map(_infer_narrowest_type, extra_cols)).first()
        if extra_names
        else []
    )
    typed_cols = [
        col.try_cast(data_type).alias(name)
        for col, data_type, name in zip(extra_cols, extra_types, extra_names)
    ]
    return records.select("symbol", *RECORD_COLUMNS, *typed_cols)


def _collect_column_names(headers: DataFrame, max_columns: int = 1000) -> set[str]:
    """Collect the distinct column names from headers that contain a ``Date`` field."""
    valid_headers = headers.select(_split_fields("header").alias("names")).where(
        array_contains("names", "Date")
    )
    names = {
        name
        for (name,) in valid_headers.select(explode("names"))
        .distinct()
        .take(max_columns + 1)
    }
    if len(names) > max_columns:
        raise ValueError(
            f"The headers name over {max_columns} different columns, which is too many for one table."
        )
    return names


def _split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(rf"\G({_FIELD}),"))
    return when(
        terminated_line.rlike(rf"\A(?>(?:{_FIELD}),)*+\z"), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _infer_narrowest_type(value: Column) -> Column:
    return coalesce(
        *[
            when(count(value.try_cast(data_type)) == count(value), data_type)
            for data_type in _INFERABLE_TYPES
        ]
    )
