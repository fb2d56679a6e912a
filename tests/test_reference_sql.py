"""Reports compared with their reference SQL (DuckDB) on the shared tables."""

import pytest

from compare import duckdb_rows, same_rows, spark_rows
from countertrends.plans import clusters, continents, counters, messages, oracle, outlook, panel
from countertrends.streaming import archive, relay

CASES = {
    "drop_header_rows": (counters.drop_header_rows, oracle.DROP_HEADER_ROWS_SQL),
    "quarantine_counter_rows": (counters.quarantine_counter_rows, oracle.QUARANTINE_COUNTER_ROWS_SQL),
    "load_counters": (counters.load_counters, oracle.LOAD_COUNTERS_SQL),
    "counter_feed_latest": (counters.counter_feed_latest, oracle.COUNTER_FEED_LATEST_SQL),
    "counter_daily_increments": (counters.counter_daily_increments, oracle.COUNTER_DAILY_INCREMENTS_SQL),
    "weekly_counter_totals": (counters.weekly_counter_totals, oracle.WEEKLY_COUNTER_TOTALS_SQL),
    "weekly_counter_means": (counters.weekly_counter_means, oracle.WEEKLY_COUNTER_MEANS_SQL),
    "national_weekly_counter_means": (counters.national_weekly_counter_means,
                                      oracle.NATIONAL_WEEKLY_COUNTER_MEANS_SQL),
    "counter_feed_gaps": (counters.counter_feed_gaps, oracle.COUNTER_FEED_GAPS_SQL),
    "load_regions": (continents.load_regions, oracle.LOAD_REGIONS_SQL),
    "panel_cumulative_long": (panel.panel_cumulative_long, oracle.PANEL_CUMULATIVE_LONG_SQL),
    "panel_daily_increments": (panel.panel_daily_increments, oracle.PANEL_DAILY_INCREMENTS_SQL),
    "panel_corrections": (panel.panel_corrections, oracle.PANEL_CORRECTIONS_SQL),
    "panel_entities": (panel.panel_entities, oracle.PANEL_ENTITIES_SQL),
    "state_trends": (panel.state_trends, oracle.STATE_TRENDS_SQL),
    "monthly_state_trends": (panel.monthly_state_trends, oracle.MONTHLY_STATE_TRENDS_SQL),
    "weekly_state_trends": (panel.weekly_state_trends, oracle.WEEKLY_STATE_TRENDS_SQL),
    "top_trends": (panel.top_trends, oracle.TOP_TRENDS_SQL),
    "top_trends_per_month": (panel.top_trends_per_month, oracle.TOP_TRENDS_PER_MONTH_SQL),
    "top_trends_with_continent": (continents.top_trends_with_continent, oracle.TOP_TRENDS_WITH_CONTINENT_SQL),
    "country_daily_totals": (panel.country_daily_totals, oracle.COUNTRY_DAILY_TOTALS_SQL),
    "continent_daily_totals": (continents.continent_daily_totals, oracle.CONTINENT_DAILY_TOTALS_SQL),
    "continent_weekly_stats": (continents.continent_weekly_stats, oracle.CONTINENT_WEEKLY_STATS_SQL),
    "continent_weekly_stats_exact": (continents.continent_weekly_stats_exact,
                                     oracle.CONTINENT_WEEKLY_STATS_EXACT_SQL),
    "continent_weekly_stats_all_areas": (continents.continent_weekly_stats_all_areas,
                                         oracle.CONTINENT_WEEKLY_STATS_ALL_AREAS_SQL),
    "state_weekly_stats": (panel.state_weekly_stats, oracle.STATE_WEEKLY_STATS_SQL),
    "unmatched_panel_countries": (continents.unmatched_panel_countries, oracle.UNMATCHED_PANEL_COUNTRIES_SQL),
    "topic_delivery_audit": (messages.topic_delivery_audit, oracle.TOPIC_DELIVERY_AUDIT_SQL),
    "relay_topic_to_store": (relay.relay_topic_to_store, oracle.RELAY_TOPIC_TO_STORE_SQL),
    "trend_cluster_seeds": (clusters.trend_cluster_seeds, oracle.TREND_CLUSTER_SEEDS_SQL),
    "monthly_trend_clusters": (clusters.monthly_trend_clusters, oracle.MONTHLY_TREND_CLUSTERS_SQL),
    "trend_cluster_centroids": (clusters.trend_cluster_centroids, oracle.TREND_CLUSTER_CENTROIDS_SQL),
    "top_trends_per_week": (panel.top_trends_per_week, oracle.TOP_TRENDS_PER_WEEK_SQL),
    "country_doubling_times": (panel.country_doubling_times, oracle.COUNTRY_DOUBLING_TIMES_SQL),
    "weekly_situation_report": (continents.weekly_situation_report, oracle.WEEKLY_SITUATION_REPORT_SQL),
    "weekly_outbreak_indicators": (counters.weekly_outbreak_indicators, oracle.WEEKLY_OUTBREAK_INDICATORS_SQL),
    "first_vs_final_weekly_means": (counters.first_vs_final_weekly_means, oracle.FIRST_VS_FINAL_WEEKLY_MEANS_SQL),
    "weekly_means_revisions": (counters.weekly_means_revisions, oracle.WEEKLY_MEANS_REVISIONS_SQL),
    "country_growth_phases": (outlook.country_growth_phases, oracle.COUNTRY_GROWTH_PHASES_SQL),
    "weekly_case_forecast": (outlook.weekly_case_forecast, oracle.WEEKLY_CASE_FORECAST_SQL),
    "settled_trend_ranking": (outlook.settled_trend_ranking, oracle.SETTLED_TREND_RANKING_SQL),
    "nearby_outbreaks": (outlook.nearby_outbreaks, oracle.NEARBY_OUTBREAKS_SQL),
    "archive_and_replay_topics": (archive.archive_and_replay_topics, oracle.ARCHIVE_AND_REPLAY_TOPICS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, tables, name):
    report, sql = CASES[name]
    folder = f"{data_root}/{tables}"
    df = report(spark, folder)
    problem = same_rows(spark_rows(df), duckdb_rows(folder, sql, df.columns))
    assert problem is None, problem
