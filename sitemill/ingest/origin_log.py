"""Ingest origin server access logs in the combined log format with a trailing trace code."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    get,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    split,
    substr,
    when,
)

from sitemill.functions.web import trailing_trace_code
from sitemill.ingest.quarantine import store_with_quarantine
from sitemill.plans.evaluation import with_computed
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.tables import read_table

# The English month names that the log format uses.
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_UNQUOTED_FIELD = '[^ "]++'
_QUOTED_FIELD = r'"((?:[^"\\]++|\\.)*+)"'
_DATE = f"[0-9]{{2}}/(?:{'|'.join(_MONTHS)})/(?!0000)[0-9]{{4}}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
_LINE = (
    rf'(?s)\A{_UNQUOTED_FIELD} - {_UNQUOTED_FIELD} \[{_DATE}:{_TIME} {_OFFSET}\] "[A-Z]++ {_UNQUOTED_FIELD} {_UNQUOTED_FIELD}" '
    rf"[1-5][0-9]{{2}} (?:[0-9]{{1,18}}|-) {_QUOTED_FIELD} {_QUOTED_FIELD} trace=(?:[0-9a-f]{{16}}|-)\z"
)
# The space-delimited fields of a well-formed line. Only the last one can contain spaces.
_FIELD_NAMES = "ip dash user time offset method uri protocol status bytes rest".split()


def parse_origin_lines(lines: DataFrame) -> DataFrame:
    """Add `is_valid` and the typed fields of `raw_line`. The fields are null unless the whole line is valid."""
    line = col("raw_line")
    split_df = with_computed(
        lines, "parts", when(line.rlike(_LINE), split(line, " ", len(_FIELD_NAMES)))
    )
    raw_fields = {name: get("parts", index) for index, name in enumerate(_FIELD_NAMES)}
    timestamped_df = with_computed(
        split_df, "ts", _parse_utc_timestamp(raw_fields["time"], raw_fields["offset"])
    )
    is_valid = col("ts").isNotNull()
    quoted_pattern = rf"(?s)\A{_QUOTED_FIELD} {_QUOTED_FIELD}"
    parsed_fields = {
        "client_ip": _null_if_dash(raw_fields["ip"]),
        "http_method": substr(raw_fields["method"], lit(2)),
        "uri": _null_if_dash(raw_fields["uri"]),
        "http_status": raw_fields["status"].try_cast("int"),
        "bytes_sent": _null_if_dash(raw_fields["bytes"]).try_cast("long"),
        "referrer": _null_if_dash(
            regexp_extract(raw_fields["rest"], quoted_pattern, 1)
        ),
        "user_agent": _null_if_dash(
            regexp_extract(raw_fields["rest"], quoted_pattern, 2)
        ),
        "trace_code": trailing_trace_code(line),
    }
    validated_columns = (
        when(is_valid, value).alias(name) for name, value in parsed_fields.items()
    )
    return timestamped_df.select(
        *lines.columns, is_valid.alias("is_valid"), "ts", *validated_columns
    )


def _parse_utc_timestamp(time: Column, offset: Column) -> Column:
    """Parse fields like `[17/Mar/2025:17:04:09` and `+0100]` to UTC. Invalid calendar dates return null."""
    month = array_position(lit(_MONTHS), time.substr(5, 3))
    date_str = concat_ws("-", time.substr(9, 4), month, time.substr(2, 2))
    local_ts = concat(date_str, lit(" "), time.substr(14, 8)).try_cast("timestamp_ntz")
    offset_hours = offset.substr(1, 3).try_cast("int")
    offset_minutes = offset.substr(1, 5).try_cast("int") % 100
    return local_ts - make_dt_interval(hours=offset_hours, mins=offset_minutes)


def _null_if_dash(field: Column) -> Column:
    return nullif(field, lit("-"))


def origin_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw access logs into a typed table partitioned by day, and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "origin_log").select(
        "line_id", "server_name", "raw_line"
    )
    return store_with_quarantine(
        parse_origin_lines(lines.distinct()),
        resolve_output_folder(spark, output),
        is_good=col("is_valid"),
        raw="raw_line",
        quarantined=["line_id", "server_name", "is_valid"],
        day_of="ts",
        delivered=lines.select("line_id").distinct().count(),
    )
