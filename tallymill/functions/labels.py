"""Column expressions that format values for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    substring,
    to_json,
)

from tallymill.functions import ColumnOrName, as_column


def format_minutes(minutes: ColumnOrName) -> Column:
    """Two decimals and the unit, without thousands separators: ``1012.50 minutes``."""
    return format_string("%.2f minutes", as_column(minutes).cast("double"))


def format_month_key(
    host: ColumnOrName,
    year: ColumnOrName,
    month: ColumnOrName,
    sep: str = "/",
    zero_based: bool = False,
) -> Column:
    """Build a report key such as ``a.example-2022/7``. With ``zero_based``, January is written as 0."""
    display_month = as_column(month) - int(zero_based)
    return concat(host, lit("-"), concat_ws(sep, year, display_month))


def to_json_array(*values: ColumnOrName) -> Column:
    """Build a variant array of mixed-type values, which :func:`to_json_string` serializes like ``["a.png",2]``."""
    return array(*[as_column(value).cast("variant") for value in values])


def to_json_string(value: ColumnOrName) -> Column:
    """Serialize a value of any type to compact JSON. Spark's ``to_json`` alone rejects strings and numbers."""
    array_json = to_json(array(value))
    return substring(array_json, 2, length(array_json) - 2)
