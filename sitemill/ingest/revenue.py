"""Ingest advertiser revenue CSV files and build a ledger from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_substr,
    replace,
    struct,
    substr,
    when,
)

from sitemill.ingest.quarantine import store_with_quarantine
from sitemill.plans.batches import DAY_MINUTES, iter_pending_batches
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table

_HEADER = ["entry_ref", "host", "earned_on", "amount", "memo"]
# Spark's CSV parser silently repairs malformed quoting, so the line format is validated with a regex.
_FIELD = '("(?:[^"]++|"")*+"|[^",]*+)'
_LINE = r"\A" + ",".join([_FIELD] * len(_HEADER)) + r"\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"
_MONEY_TYPE = "decimal(18,2)"
_LINE_ORDER = ["received_at", "line_id"]


def parse_revenue_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into typed columns or set `problem` to its first error. Drop headers and empty lines."""
    line = col("raw_line")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"{_FIELD},"), 1)
    records = lines.filter(~line.isin("", ",".join(_HEADER)))
    split_df = with_computed(records, "fields", when(line.rlike(_LINE), raw_fields))
    unquoted_df = split_df.withColumns(
        {name: _unquote(get("fields", i)) for i, name in enumerate(_HEADER)}
    )
    parsed_fields = {
        "entry_ref": col("entry_ref"),
        "host": lower("host"),
        "earned_on": regexp_substr("earned_on", lit(_DATE)).try_cast("date"),
        "amount": regexp_substr("amount", lit(_AMOUNT)).try_cast(_MONEY_TYPE),
        "memo": nullif("memo", lit("")),
    }
    rejection_reason = (
        when(isnull("fields"), "shape")
        .when((col("entry_ref") == "") | (col("host") == ""), "missing")
        .when(parsed_fields["earned_on"].isNull(), "date")
        .when(parsed_fields["amount"].isNull(), "amount")
    )
    validated_columns = (
        when(isnull("problem"), value).alias(name)
        for name, value in parsed_fields.items()
    )
    return with_computed(unquoted_df, "problem", rejection_reason).select(
        *lines.columns, "problem", *validated_columns
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def build_ledger_entries(parsed_lines: DataFrame) -> DataFrame:
    """Convert each valid line to a ledger row, initializing `earliest` from the line itself."""
    valid_df = parsed_lines.filter(isnull("problem"))
    return _select_ledger_columns(
        valid_df.withColumn("earliest", struct(*_LINE_ORDER, "amount"))
    )


def settle_entries(statements: DataFrame) -> DataFrame:
    """Return one ledger row per entry with its latest values, regardless of input order or duplicates."""
    latest = F.max(struct(*_LINE_ORDER, "host", "earned_on", "amount")).alias("latest")
    entries = statements.groupBy("entry_ref").agg(
        latest, F.min("earliest").alias("earliest")
    )
    return _select_ledger_columns(entries.select("entry_ref", "latest.*", "earliest"))


def _select_ledger_columns(df: DataFrame) -> DataFrame:
    adjustment = (
        (col("amount") - col("earliest.amount")).cast(_MONEY_TYPE).alias("adjustment")
    )
    return df.select(
        "entry_ref", "host", "earned_on", "amount", adjustment, *_LINE_ORDER, "earliest"
    )


def revenue_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate CSV lines against a schema, quarantine rejects with a reason, and count both outcomes per file."""
    output = resolve_output_folder(spark, output)
    stored_df = store_with_quarantine(
        parse_revenue_lines(
            read_table(spark, data_dir, "revenue_lines").drop("received_at")
        ),
        output,
        is_good=isnull("problem"),
        raw="raw_line",
        quarantined=["line_id", "file_name", "problem"],
    )
    file_counts = stored_df.groupBy("file_name").agg(
        count_if(isnull("problem")).alias("good_lines"),
        count("problem").alias("bad_lines"),
    )
    StoredTable(spark, f"{output}/file_counts").overwrite(file_counts)
    return stored_df


def revenue_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    span_minutes: int = DAY_MINUTES,
) -> DataFrame:
    """Upsert revenue files into a stored ledger, where later lines supersede earlier ones for the same entry."""
    lines = read_table(spark, data_dir, "revenue_lines")
    parsed = parse_revenue_lines(lines)
    ledger = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        Layout.keyed("entry_ref", estimate_bucket_count(lines)),
    )
    ledger.create(build_ledger_entries(parsed))
    for batch, batch_filter in iter_pending_batches(
        lines, "line_id", "received_at", ledger, batches, span_minutes
    ):
        ledger.merge(
            build_ledger_entries(parsed.filter(batch_filter)),
            ["entry_ref"],
            settle_entries,
            batch,
        )
    return ledger.read().drop("received_at", "earliest")
