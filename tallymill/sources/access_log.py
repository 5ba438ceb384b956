"""Read and parse web server logs in the Common Log Format::

    host ident user [dd/Mon/yyyy:HH:mm:ss offset] "method url protocol" status bytes

The protocol may be missing, and anything after the byte count is ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from tallymill.functions.times import log_timestamp
from tallymill.session import use_utc
from tallymill.sources.text import (
    is_archive,
    read_columns,
    read_folder_lines,
    read_lines,
    repartition_small_scan,
)
from tallymill.sources.validation import handle_malformed, match_once

# List whitespace characters explicitly: Java matches a literal character class three times as fast as [^"\s].
_FIELD = r"[^ \t\n\x0b\f\r]+"
_QUOTED_FIELD = r'[^" \t\n\x0b\f\r]+'

_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_INVALID_DATE = rf"31/(?:Feb|Apr|Jun|Sep|Nov)|30/Feb|29/Feb/(?!{_LEAP_YEAR})"
_DATE = r"(?:0[1-9]|[12]\d|3[01])/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(?!0000)\d{4}"
_VALID_TIMESTAMP = rf"(?i:(?!{_INVALID_DATE}){_DATE}):(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_BEFORE_TIME = rf"^{_FIELD} {_FIELD} {_FIELD} \["
_AFTER_TIME = rf' [+-]\d{{4}}\] "{_QUOTED_FIELD} {_QUOTED_FIELD}(?: +{_QUOTED_FIELD})? *" \d{{3}} {_FIELD}'
_ENTRY = _BEFORE_TIME + _VALID_TIMESTAMP + _AFTER_TIME
_ENTRY_WITH_ANY_TIME = _BEFORE_TIME + r"[^\]\s]+" + _AFTER_TIME
_PROTOCOL = rf"^(?:{_FIELD} ){{6}}{_QUOTED_FIELD} +({_QUOTED_FIELD})"


def parse_access_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into typed columns in a batch or streaming DataFrame, and set the session time zone to UTC.

    The new columns are ``is_valid, host, ts, utc_offset, method, url, protocol, status, bytes``. ``ts`` is the
    local time as logged. For invalid lines, all new columns except ``is_valid`` are null.

    Each line is validated with a single regex match. Fields are then extracted by splitting on spaces, which
    is much cheaper than one match per field, and Spark prunes the columns that a query does not use.
    """
    use_utc(lines_df.sparkSession)
    entry = col("_entry")
    bytes_field = substring_index(entry, " ", -1)
    fields = {
        "is_valid": entry.isNotNull(),
        "host": substring_index(entry, " ", 1),
        "ts": log_timestamp(_extract_field(entry, 4, opened_by="[")),
        "utc_offset": substring(_extract_field(entry, 5), 1, 5),
        "method": _extract_field(entry, 6, opened_by='"'),
        "url": substring_index(_extract_field(entry, 7), '"', 1),
        "protocol": nullif(regexp_extract(entry, _PROTOCOL, 1), lit("")),
        "status": substring(substring_index(entry, " ", -2), 1, 3).cast("int"),
        "bytes": when(bytes_field.rlike(r"\A\d{1,18}\z"), bytes_field.try_cast("long")),
    }
    return (
        lines_df.withColumn("_entry", match_once("line", _ENTRY))
        .withColumns(fields)
        .drop("_entry")
    )


def parse_requests(lines_df: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Parse log lines and return the valid requests. ``on_invalid`` is ``"drop"`` or ``"fail"``."""
    if on_invalid == "keep":
        raise ValueError(
            "An invalid line is not a request; use parse_access_log to keep such lines."
        )
    return handle_malformed(parse_access_log(lines_df), on_invalid)


def read_requests(
    spark: SparkSession, path: str, on_invalid: str = "drop"
) -> DataFrame:
    """Read and parse requests from the log files at ``path``."""
    return parse_requests(read_lines(spark, path), on_invalid)


def read_server_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests with a ``server_name`` column. For text files, it is the name of the parent directory."""
    if is_archive(path):
        return parse_requests(
            repartition_small_scan(
                read_columns(spark, path, "server_name string, line string")
            )
        )
    return parse_requests(read_folder_lines(spark, path).toDF("server_name", "line"))


def classify_line() -> Column:
    """Classify a parsed line as ``valid``, ``blank``, ``bad_time`` (only the timestamp is invalid) or ``bad_shape``."""
    line = col("line")
    return (
        when(col("is_valid"), "valid")
        .when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(line.rlike(_ENTRY_WITH_ANY_TIME), "bad_time")
        .otherwise("bad_shape")
    )


def _extract_field(entry: Column, position: int, opened_by: str = " ") -> Column:
    return substring_index(substring_index(entry, " ", position), opened_by, -1)
