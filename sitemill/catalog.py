"""Registry of all jobs, keyed by name.

A job takes a session and the input table directory, and returns a DataFrame. Jobs that persist
data also take an `output` directory. Keyword-only parameters define the job's options.
"""

from collections.abc import Callable
from inspect import getfile, unwrap
from pathlib import Path

from pyspark.sql import DataFrame

from sitemill.activity.funnel import purchase_funnel
from sitemill.activity.properties import event_property_summary
from sitemill.activity.users import daily_active_users, user_value_deltas
from sitemill.crawl.freshness import recrawl_priorities
from sitemill.crawl.hosts import host_term_vectors
from sitemill.crawl.links import (
    anchor_text_index,
    broken_link_report,
    reverse_link_graph,
)
from sitemill.crawl.redirects import redirect_resolution
from sitemill.crawl.snapshot import crawl_snapshot
from sitemill.graph.betweenness import link_betweenness, link_route_shares
from sitemill.graph.communities import link_communities
from sitemill.graph.components import link_components
from sitemill.graph.cores import link_core_numbers
from sitemill.graph.distances import link_distances
from sitemill.graph.importance import article_pagerank, hubs_and_authorities
from sitemill.graph.strong_components import link_strong_components
from sitemill.graph.suggestions import link_suggestions
from sitemill.graph.triangles import link_triangles
from sitemill.ingest.anonymization import request_anonymized_export
from sitemill.ingest.archive import request_archive_load
from sitemill.ingest.articles import article_edits_merge
from sitemill.ingest.beacons import beacon_field_census, beacon_json_ingest
from sitemill.ingest.conversion import format_conversion
from sitemill.ingest.erasure import visitor_erasure
from sitemill.ingest.history import article_version_history
from sitemill.ingest.origin_log import origin_log_ingest
from sitemill.ingest.profiles import table_profile_drift
from sitemill.ingest.revenue import revenue_csv_ingest, revenue_ledger_upsert
from sitemill.ingest.warehouse import request_star_schema_load
from sitemill.learning.clusters import article_clusters
from sitemill.learning.forecast import site_traffic_forecast
from sitemill.learning.recommendations import site_recommendations
from sitemill.learning.robots import robot_visitor_classifier
from sitemill.learning.themes import article_topic_model
from sitemill.learning.topics import article_topic_classifier
from sitemill.sales.audit import sales_quality_audit
from sitemill.sales.baskets import parts_bought_together
from sitemill.sales.customers import (
    customer_geography,
    customer_year_sets,
    regional_revenue_report,
    top_orders_per_customer,
)
from sitemill.sales.lines import large_quantity_lines, line_status_summary
from sitemill.sales.orders import (
    order_subtotals,
    orders_by_line_match,
    orders_total_sort,
    orders_with_lines,
)
from sitemill.search.clicks import clicked_article_versions
from sitemill.search.index import inverted_index_build
from sitemill.search.live_index import index_incremental_update
from sitemill.search.passages import index_passage_search
from sitemill.search.query_log import query_completions, search_click_report
from sitemill.search.related import related_articles
from sitemill.search.retrieval import phrase_search, ranked_search
from sitemill.search.spelling import query_spelling_suggestions
from sitemill.streaming.confirmations import stream_edge_origin_match
from sitemill.streaming.traffic import stream_site_traffic
from sitemill.streaming.trends import stream_trending_queries
from sitemill.streaming.url_health import stream_crawl_state
from sitemill.streaming.visits import stream_site_visits
from sitemill.streaming.words import stream_word_count
from sitemill.text.grep import document_grep
from sitemill.text.ngrams import ngram_counts, word_collocations, word_cooccurrence
from sitemill.text.word_count import tf_idf_weights, word_count
from sitemill.traffic.attribution import signup_attribution
from sitemill.traffic.change_points import site_traffic_change_points
from sitemill.traffic.comparisons import signup_rate_comparisons
from sitemill.traffic.daily import daily_traffic_refresh
from sitemill.traffic.earnings import site_revenue_yield
from sitemill.traffic.estimates import (
    approx_heavy_clients,
    approx_latency_percentiles,
    approx_unique_visitors,
    stratified_request_sample,
)
from sitemill.traffic.hazards import visitor_departure_hazards
from sitemill.traffic.health import edge_origin_reconciliation, site_error_spikes
from sitemill.traffic.intervals import signup_rate_intervals
from sitemill.traffic.origins import referrer_sources, traffic_by_country
from sitemill.traffic.pages import hourly_page_hits, page_transitions, top_pages
from sitemill.traffic.sequence_rules import page_sequence_rules
from sitemill.traffic.sequences import frequent_page_sequences
from sitemill.traffic.site_sets import frequent_site_sets
from sitemill.traffic.speed import site_page_speed
from sitemill.traffic.survival import visitor_lifetime_summary, visitor_survival_curves
from sitemill.traffic.visitors import visitor_sessions, weekly_retention
from sitemill.traffic.visits import landing_page_report, site_peak_concurrency
from sitemill.vectors.components import embedding_principal_components
from sitemill.vectors.live_index import embedding_index_refresh
from sitemill.vectors.neighbours import embedding_neighbours
from sitemill.vectors.spectrum import embedding_variance_spectrum

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        document_grep,
        ngram_counts,
        word_cooccurrence,
        word_collocations,
        word_count,
        tf_idf_weights,
        clicked_article_versions,
        inverted_index_build,
        index_incremental_update,
        query_completions,
        search_click_report,
        related_articles,
        ranked_search,
        phrase_search,
        index_passage_search,
        query_spelling_suggestions,
        recrawl_priorities,
        host_term_vectors,
        reverse_link_graph,
        anchor_text_index,
        broken_link_report,
        redirect_resolution,
        crawl_snapshot,
        request_archive_load,
        visitor_erasure,
        article_edits_merge,
        article_version_history,
        beacon_json_ingest,
        beacon_field_census,
        format_conversion,
        origin_log_ingest,
        revenue_csv_ingest,
        revenue_ledger_upsert,
        request_star_schema_load,
        request_anonymized_export,
        table_profile_drift,
        daily_traffic_refresh,
        site_revenue_yield,
        approx_unique_visitors,
        approx_latency_percentiles,
        approx_heavy_clients,
        stratified_request_sample,
        edge_origin_reconciliation,
        site_error_spikes,
        referrer_sources,
        signup_attribution,
        traffic_by_country,
        hourly_page_hits,
        top_pages,
        page_transitions,
        frequent_site_sets,
        frequent_page_sequences,
        page_sequence_rules,
        site_page_speed,
        visitor_sessions,
        weekly_retention,
        landing_page_report,
        site_peak_concurrency,
        site_traffic_change_points,
        visitor_survival_curves,
        visitor_lifetime_summary,
        visitor_departure_hazards,
        signup_rate_intervals,
        signup_rate_comparisons,
        purchase_funnel,
        event_property_summary,
        daily_active_users,
        user_value_deltas,
        parts_bought_together,
        sales_quality_audit,
        customer_geography,
        top_orders_per_customer,
        customer_year_sets,
        regional_revenue_report,
        large_quantity_lines,
        line_status_summary,
        orders_total_sort,
        order_subtotals,
        orders_with_lines,
        orders_by_line_match,
        link_communities,
        link_components,
        link_strong_components,
        link_distances,
        article_pagerank,
        hubs_and_authorities,
        link_triangles,
        link_suggestions,
        link_core_numbers,
        link_betweenness,
        link_route_shares,
        article_clusters,
        site_recommendations,
        site_traffic_forecast,
        robot_visitor_classifier,
        article_topic_model,
        article_topic_classifier,
        embedding_neighbours,
        embedding_index_refresh,
        embedding_principal_components,
        embedding_variance_spectrum,
        stream_edge_origin_match,
        stream_site_traffic,
        stream_trending_queries,
        stream_crawl_state,
        stream_site_visits,
        stream_word_count,
    )
}


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the reference DuckDB query for a job with default options, or None if SQL can't express it.

    The query is stored next to the job's module and is written for obvious correctness, not for scale.
    """
    sql_path = Path(getfile(unwrap(job))).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
