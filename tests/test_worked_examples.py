"""Tests that run report jobs on small synthetic inputs and compare with hand-calculated results."""

from datetime import date
from decimal import Decimal
from math import log

import pytest

from sitemill.catalog import JOBS
from sitemill.sources.store import StoredTable
from tests.comparison import assert_rows
from tests.tables import at, write_tables

SUNDAY = date(2025, 3, 9)


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path_factory.mktemp("worked"), **tables)
    )


def requests(*rows):
    defaults = {
        "ts": at(),
        "logged_at": at(),
        "site_id": 1,
        "visitor_id": 1,
        "http_method": "GET",
        "http_status": 200,
    }
    return [
        {**defaults, "request_id": request_id, "uri": "/", **row}
        for request_id, row in enumerate(rows)
    ]


def make_article_rows(*bodies):
    return [
        (article_id, 1, None, f"title {article_id}", body)
        for article_id, body in enumerate(bodies)
    ]


def make_search_rows(*rows):
    return [(i, at(i), *row) for i, row in enumerate(rows)]


VISIT = requests(
    {"uri": "/a?x"},
    {"ts": at(30), "uri": "/b"},
    {"ts": at(61), "uri": "/a"},
    {"ts": at(62), "uri": "/a"},
)


def test_bm25_scores(run):
    result_df = run(
        "ranked_search",
        saved_queries=[(1, "Cat cat owl")],
        articles=make_article_rows("cat cat dog", "cat", "x y", None),
    )
    assert_rows(
        result_df, [(1, 1, 1, log(1.6) * 2.2 / 1.75), (1, 2, 0, log(1.6) * 4.4 / 3.65)]
    )


def test_passage_search_returns_earliest_shortest_match_with_snippet(run):
    articles = make_article_rows(
        "a x x b 1 2 3 4 5 6 B x A 7 b 8 9 10 11", "b a", "only a"
    )
    result_df = run(
        "index_passage_search", saved_queries=[(1, "a b a")], articles=articles
    )
    assert_rows(
        result_df,
        [
            (1, 1, 1, 0, 1, 1.0, "b a"),
            (1, 2, 0, 10, 12, 5 / 19, "2 3 4 5 6 b x a 7 b 8 9 10"),
        ],
    )


def test_collocations_require_minimum_count_and_lift(run):
    texts = ["red fox"] * 5 + ["the the"] * 11 + ["rare pair"] * 4
    result_df = run(
        "word_collocations", documents=[(i, text, "en") for i, text in enumerate(texts)]
    )
    assert_rows(result_df, [("en", "red", "fox", 5, 2.0)])


def test_query_completions_and_click_report(run):
    searches = make_search_rows(
        (1, "A b", 1), (2, "a-b", 0), (None, "a b"), (1, "ax"), (1, "ax")
    )
    assert_rows(
        run("query_completions", searches=searches),
        [(prefix, 1, "a b", 3) for prefix in ("a", "a ", "a b")],
    )
    report_df = run(
        "search_click_report", searches=searches * 2, articles=make_article_rows("x")
    )
    assert_rows(
        report_df, [("a b", 3, 2, 2 / 3, 0, "title 0"), ("ax", 2, 1, 0.0, None, None)]
    )


def test_sessions_transitions_and_landing_pages_for_single_visitor(run):
    expected_sessions = [
        (1, 1, at(), at(30), 2, 1, "/a?x", "/b"),
        (1, 2, at(61), at(62), 2, 1, "/a", "/a"),
    ]
    assert_rows(run("visitor_sessions", edge_requests=VISIT * 2), expected_sessions)
    assert_rows(
        run("page_transitions", edge_requests=VISIT),
        [(1, "/a", "/b", 1, 0.5), (1, "/a", "/a", 1, 0.5)],
    )
    assert_rows(
        run("landing_page_report", edge_requests=VISIT[:3]),
        [(1, "/a", 2, 0.5, 1.5, 900.0)],
    )


def test_sessions_sharing_a_boundary_timestamp_are_concurrent(run):
    rows = requests(
        {},
        {"ts": at(10)},
        {"visitor_id": 2, "ts": at(10)},
        {"visitor_id": 3, "ts": at(11)},
    )
    assert_rows(run("site_peak_concurrency", edge_requests=rows), [(1, 2, at(10))])


def test_funnel_steps_require_strictly_increasing_timestamps(run):
    steps = [
        (0, 1, "view"),
        (1, 1, "click"),
        (2.5, 1, "purchase"),
        (0, 2, "view"),
        (0, 2, "click"),
        (1, 3, "click"),
    ]
    events = [
        (i, at(minute), user_id, event_type)
        for i, (minute, user_id, event_type) in enumerate(steps)
    ]
    assert_rows(run("purchase_funnel", events=events), [(SUNDAY, 2, 1, 1, 150.0)])


def test_retention_weeks_start_on_monday(run):
    result_df = run(
        "weekly_retention",
        edge_requests=requests({}, {"visitor_id": 2}, {"ts": at(days=1)}),
    )
    assert_rows(
        result_df, [(date(2025, 3, 3), 0, 2, 2, 1.0), (date(2025, 3, 3), 1, 1, 2, 0.5)]
    )


@pytest.mark.parametrize("calm_requests, is_spike", [(2, False), (3, True)])
def test_error_spike_requires_rate_above_three_times_baseline(
    run, calm_requests, is_spike
):
    rows = requests(
        *[{}] * calm_requests,
        {"http_status": 500},
        *[{"ts": at(days=7), "http_status": 599}] * 5,
    )
    expected = [
        (1, SUNDAY, calm_requests + 1, 1, 0, 0, False),
        (1, date(2025, 3, 16), 5, 5, calm_requests + 1, 1, is_spike),
    ]
    assert_rows(run("site_error_spikes", edge_requests=rows), expected)


def test_referrers_are_classified_by_source_type(run):
    rows = requests(
        *(
            {"referrer": r}
            for r in (None, "app", "HTTP://www.Own.example:1", "https://www.x.example/")
        )
    )
    expected_sources = [
        ("direct", None),
        ("other", None),
        ("internal", None),
        ("external", "x.example"),
    ]
    result_df = run("referrer_sources", edge_requests=rows, sites=[(1, "own.example")])
    assert_rows(result_df, [(1, *source, 1, 0.25) for source in expected_sources])


def test_signup_attribution_credits_external_touchpoints_in_seven_day_lookback(run):
    touchpoints = [
        ("old", -1),
        ("a", 0),
        ("own", 5),
        ("b", 6),
        ("b", 7),
        ("late", 7 * 24 * 60 + 1),
    ]
    rows = requests(
        *(
            {"referrer": f"http://{host}", "ts": at(minute)}
            for host, minute in touchpoints
        )
    )
    beacons = [
        (visitor_id, at(days=7), 5, visitor_id, '{"kind":"signup"}')
        for visitor_id in (1, 2)
    ]
    result_df = run(
        "signup_attribution",
        edge_requests=rows,
        beacons=beacons,
        sites=[(1, "www.OWN")],
    )
    assert_rows(
        result_df, [(5, "a", 1, 0, 1 / 3), (5, "b", 0, 1, 2 / 3), (5, None, 1, 1, 1.0)]
    )


def test_frequent_site_sets_require_minimum_support(run):
    baskets = [(1, 2)] * 5 + [(1, 3)] * 3
    rows = requests(
        *(
            {"visitor_id": i, "site_id": site_id}
            for i, basket in enumerate(baskets)
            for site_id in basket
        )
    )
    result_df = run("frequent_site_sets", edge_requests=rows)
    assert_rows(
        result_df, [([1], 1, 8, 1.0), ([2], 1, 5, 0.625), ([1, 2], 2, 5, 0.625)]
    )


def test_clicks_join_to_article_version_as_of_click_time(run):
    edits = [(7, 0, at(1), at(99), False), (8, 0, at(2), at(2), True)]
    clicks = make_search_rows(*[(1, "q", 0)] * 3, (1, "q", 404), (1, "q"))
    result_df = run(
        "clicked_article_versions",
        searches=clicks,
        articles=make_article_rows("x"),
        article_edits=edits,
    )
    expected_states = [
        (0, None, "original"),
        (0, 7, "edited"),
        (0, 8, "deleted"),
        (404, None, "unknown"),
    ]
    assert_rows(
        result_df, [(i, at(i), *state) for i, state in enumerate(expected_states)]
    )


def test_spelling_suggests_most_frequent_word_at_edit_distance_one(run):
    result_df = run(
        "query_spelling_suggestions",
        searches=make_search_rows((1, "cax dg zzz cat")),
        articles=make_article_rows("cat car", "cat dog"),
    )
    assert_rows(result_df, [("cax", 1, "cat", 2), ("dg", 1, "dog", 1)])


def test_recrawl_priority_for_page_changed_in_one_of_two_daily_recrawls(run):
    fetches = [
        (day, "u", at(days=day), 200, None, html) for day, html in enumerate("aab")
    ] + [(9, "v", at(days=3))]
    assert_rows(
        run("recrawl_priorities", crawl_fetches=fetches),
        [("u", 2, 1, at(days=2), -log(0.6), 0.4)],
    )


def test_load_time_percentiles(run):
    beacons = [
        (i, at(), 1, 1, f'{{"timing":{{"load_ms":{ms}}}}}')
        for i, ms in enumerate([10, 20, 2500, 2501, -1])
    ]
    assert_rows(run("site_page_speed", beacons=beacons), [(1, 4, 20, 2500, 2501, 0.25)])


def test_restated_revenue_per_thousand_views(run):
    lines = [
        (i, "file", at(), f"E1,One.example,2025-03-09,{amount},")
        for i, amount in enumerate([9, 2])
    ]
    result_df = run(
        "site_revenue_yield",
        revenue_lines=lines,
        edge_requests=VISIT,
        sites=[(1, "one.example")],
    )
    assert_rows(result_df, [("one.example", SUNDAY, 4, Decimal(2), 500.0)])


def test_only_integer_properties_are_summarized(run):
    events = [
        (i, at(), 1, "view", 0.0, props)
        for i, props in enumerate(['{"k":1}', '{"k":4}', '{"k":"9"}', "{"])
    ]
    assert_rows(
        run("event_property_summary", events=events), [("view", 4, 1, 2, 1, 4, 2.5)]
    )


def test_revenue_by_nation_includes_share_and_prior_year(run):
    orders = [(1, 1, 1995), (2, 1, 1996), (3, 2, 1996)]
    result_df = run(
        "regional_revenue_report",
        orders=[
            (key, customer, "O", 1.0, at().replace(year=year))
            for key, customer, year in orders
        ],
        lineitem=[(key, 1, 1, 1, 1.0, 20.0, 0.5) for key in (1, 2, 2, 2, 3, 404)],
        customer=[(1, "One", 0), (2, "Two", 1)],
        nation=[(0, "North", 0), (1, "South", 0)],
        region=[(0, "Up")],
    )
    north_rows = [
        ("Up", "North", 1995, 10.0, 1, 1.0, None),
        ("Up", "North", 1996, 30.0, 1, 0.75, 10.0),
    ]
    assert_rows(result_df, [*north_rows, ("Up", "South", 1996, 10.0, 1, 0.25, None)])


def test_version_history_orders_by_event_time_and_skips_no_op_edits(run):
    edits = [
        (5, 0, at(40), at(days=0), False, "title 0", "back"),
        (4, 0, at(30), at(days=0), True),
        (3, 0, at(20), at(days=0), False, None, "second"),
        (2, 0, at(10), at(days=1), False, None, "second"),
        (1, 0, at(10), at(days=1), False, "title 0", "brief"),
        (6, 9, at(10), at(days=1), True),
    ]
    assert_rows(
        run(
            "article_version_history",
            articles=make_article_rows("first"),
            article_edits=edits * 2,
        ),
        [
            (0, 1, None, "title 0", "first", None, at(10), "replaced"),
            (0, 2, 1, "title 0", "brief", at(10), at(10), "replaced"),
            (0, 3, 2, None, "second", at(10), at(30), "deleted"),
            (0, 4, 5, "title 0", "back", at(40), None, "current"),
        ],
    )


def test_quality_audit_publishes_valid_rows_and_quarantines_failures_with_reasons(
    spark, tmp_path, output
):
    def make_line_item(
        order_key, line_number, part_key=1, discount=1.0, ship_date=at()
    ):
        return (
            order_key,
            part_key,
            1,
            line_number,
            2.0,
            20.0,
            discount,
            None,
            None,
            None,
            ship_date,
        )

    orders = [(1, 7, "O", 20.0, at(), None), (2, 404, "O", -0.0, at(), None)]
    invalid_lines = [
        *[(*make_line_item(1, 2), ["line_key"])] * 2,
        (
            *make_line_item(1, 3, part_key=None, discount=1.5),
            ["line_part", "line_amounts"],
        ),
        (*make_line_item(1, 4, ship_date=at(-1)), ["line_date"]),
        (*make_line_item(404, 1), ["line_order", "line_date"]),
    ]
    valid_lines = [make_line_item(1, 1), make_line_item(2, 1)]
    dimensions = {"customer": [(7,)], "part": [(1,)], "supplier": [(1,)]}
    data_dir = write_tables(
        tmp_path,
        orders=orders,
        lineitem=valid_lines + [row[:-1] for row in invalid_lines],
        **dimensions,
    )
    failure_counts = {
        "key": 2,
        "order": 1,
        "part": 1,
        "supplier": 0,
        "amounts": 1,
        "date": 2,
        "all": 5,
    }
    expected_report = [
        (f"line_{rule}", 7, count) for rule, count in failure_counts.items()
    ]
    expected_report += [
        (f"order_{rule}", 2, 1) for rule in ("customer", "price", "all")
    ]
    assert_rows(JOBS["sales_quality_audit"](spark, data_dir, output), expected_report)
    invalid_orders = [(*orders[1], ["order_customer", "order_price"])]
    expected_tables = {
        "orders": orders[:1],
        "lines": valid_lines,
        "quarantined_orders": invalid_orders,
        "quarantined_lines": invalid_lines,
    }
    for name, rows in expected_tables.items():
        assert_rows(StoredTable(spark, f"{output}/{name}").read(), rows)
