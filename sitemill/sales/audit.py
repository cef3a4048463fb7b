"""Data quality checks that run on orders and line items before publishing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from sitemill.operators.joins import lookup_join, with_group_totals, with_match_flag
from sitemill.plans.workspace import Checkpoint, resolve_output_folder, working_tables
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_tables

_POSITIVE = "{0} > 0 AND {0} < double('Infinity')"
# Predicates that every row must satisfy. A rule that evaluates to null counts as a failure.
ORDER_RULES = {
    "order_customer": "has_customer",
    "order_price": _POSITIVE.format("o_totalprice"),
}
LINE_RULES = {
    "line_key": "l_linenumber IS NOT NULL AND rows_with_key = 1",
    "line_order": "has_order",
    "line_part": "has_part",
    "line_supplier": "has_supplier",
    "line_amounts": " AND ".join(
        [
            _POSITIVE.format("l_quantity"),
            _POSITIVE.format("l_extendedprice"),
            "l_discount BETWEEN 0 AND 1",
        ]
    ),
    "line_date": "l_shipdate >= o_orderdate",
}


def check_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate each order and list the rules it fails in `broken_rules`."""
    enriched = with_match_flag(
        orders,
        customers.selectExpr("c_custkey AS o_custkey"),
        ["o_custkey"],
        "has_customer",
    )
    return _with_broken_rules(enriched, ORDER_RULES, orders.columns)


def check_lines(
    lines: DataFrame, orders: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Validate each line item and list the rules it fails in `broken_rules`."""
    enriched = with_group_totals(
        lines, ["l_orderkey", "l_linenumber"], rows_with_key=count("*")
    )
    order_dates = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_orderdate", "true AS has_order"
    )
    enriched = lookup_join(enriched, order_dates, "l_orderkey", "left")
    enriched = with_match_flag(
        enriched, parts.selectExpr("p_partkey AS l_partkey"), ["l_partkey"], "has_part"
    )
    enriched = with_match_flag(
        enriched,
        suppliers.selectExpr("s_suppkey AS l_suppkey"),
        ["l_suppkey"],
        "has_supplier",
    )
    return _with_broken_rules(enriched, LINE_RULES, lines.columns)


def _with_broken_rules(
    df: DataFrame, rules: Mapping[str, str], output_columns: list[str]
) -> DataFrame:
    violations = (
        when(expr(f"({rule}) IS NOT TRUE"), name) for name, rule in rules.items()
    )
    return df.select(
        *output_columns, array_compact(array(*violations)).alias("broken_rules")
    )


def _reconcile_with_input(checked_df: DataFrame, input_df: DataFrame) -> DataFrame:
    checkpoint = Checkpoint()
    is_valid = size("broken_rules") == 0
    checked_df = checkpoint.save(
        checked_df, clean=count_if(is_valid), quarantined=count_if(~is_valid)
    )
    if (input_count := input_df.count()) != sum(checkpoint.metrics.values()):
        raise ValueError(
            f"{input_count} rows were delivered, but the check gave {checkpoint.metrics}"
        )
    return checked_df


def _report(
    checked_df: DataFrame, rules: Mapping[str, str], overall_rule_name: str
) -> DataFrame:
    failures = {name: array_contains("broken_rules", name) for name in rules}
    failures[overall_rule_name] = size("broken_rules") > 0
    counts = (
        struct(lit(name), count("*"), count_if(failed))
        for name, failed in failures.items()
    )
    return checked_df.agg(inline(array(*counts))).toDF(
        "rule_name", "checked_rows", "failed_rows"
    )


def sales_quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the keys, referential integrity and values of orders and line items, and report per rule.

    Writes valid rows to `orders` and `lines`, invalid rows and their failed rules to
    `quarantined_orders` and `quarantined_lines`, and the summary to `report`. Nothing is published
    unless the row counts reconcile with the input.
    """
    output = resolve_output_folder(spark, output)
    table_names = "orders", "lineitem", "customer", "part", "supplier"
    orders, lines, customers, parts, suppliers = read_tables(
        spark, data_dir, *table_names
    )
    with working_tables():
        checked_tables = {
            "orders": _reconcile_with_input(check_orders(orders, customers), orders),
            "lines": _reconcile_with_input(
                check_lines(lines, orders, parts, suppliers), lines
            ),
        }
        for name, df in checked_tables.items():
            valid_df = df.filter("size(broken_rules) = 0").drop("broken_rules")
            StoredTable(spark, f"{output}/{name}").overwrite(valid_df)
            StoredTable(spark, f"{output}/quarantined_{name}").overwrite(
                df.filter("size(broken_rules) > 0")
            )
        orders_report = _report(checked_tables["orders"], ORDER_RULES, "order_all")
        report = orders_report.union(
            _report(checked_tables["lines"], LINE_RULES, "line_all")
        )
        return StoredTable(spark, f"{output}/report").overwrite(report).read()
