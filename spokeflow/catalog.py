"""Every batch report and load by name, for the command line and for tests.

Each entry is a function ``(spark, tables_dir) -> DataFrame`` that reads the
line tables (``ride_lines``, ``weather_lines``, ``ride_store``) from
``tables_dir`` and returns the report.  Loads that write tables write them
under the session's shared folder (``spark.checkpoint.dir``) and return
the table as stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans import bikes, ingest, keyed, models, network, precipitation, quality, ridership, runs, sketches, stations, stock, usage, warehouse

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "age_precipitation": precipitation.age_precipitation_job,
    "elapsed_age_precipitation": precipitation.elapsed_age_precipitation_job,
    "known_gender_age_precipitation": precipitation.known_gender_age_precipitation_job,
    "route_frequency": usage.route_frequency_job,
    "start_station_frequency": usage.start_station_frequency_job,
    "gender_counts": usage.gender_counts_job,
    "station_weekday_counts": usage.station_weekday_counts_job,
    "keyed_trips_load": keyed.keyed_trips_load_job,
    "keyed_weather_load": keyed.keyed_weather_load_job,
    "rentals_with_weather": keyed.rentals_with_weather_job,
    "daily_activity_shuffle": keyed.daily_activity_shuffle_job,
    "daily_activity_broadcast": keyed.daily_activity_broadcast_job,
    "daily_activity_keep_missing": keyed.daily_activity_keep_missing_job,
    "daily_activity_strict": keyed.daily_activity_strict_job,
    "daily_trips_with_weather": keyed.daily_trips_with_weather_job,
    "keyed_store_scan_report": keyed.keyed_store_scan_report_job,
    "ride_store_upsert": keyed.ride_store_upsert_job,
    "weather_gap_days": keyed.weather_gap_days_job,
    "weather_join_inflation": keyed.weather_join_inflation_job,
    "daily_ridership_weather": ridership.daily_ridership_weather_job,
    "ridership_by_precip_band": ridership.ridership_by_precip_band_job,
    "temperature_band_ridership": ridership.temperature_band_ridership_job,
    "snow_day_effect": ridership.snow_day_effect_job,
    "rolling_ridership_trend": ridership.rolling_ridership_trend_job,
    "ridership_anomaly_days": ridership.ridership_anomaly_days_job,
    "monthly_ridership_growth": ridership.monthly_ridership_growth_job,
    "weekday_hour_profile": ridership.weekday_hour_profile_job,
    "age_band_gender_mix": ridership.age_band_gender_mix_job,
    "age_definition_gap": ridership.age_definition_gap_job,
    "weather_sensitivity_by_station": ridership.weather_sensitivity_by_station_job,
    "busiest_start_stations": stations.busiest_start_stations_job,
    "top_routes_per_station": stations.top_routes_per_station_job,
    "hub_share_by_month": stations.hub_share_by_month_job,
    "station_monthly_rank": stations.station_monthly_rank_job,
    "station_launches": stations.station_launches_job,
    "station_daily_net_flow": stations.station_daily_net_flow_job,
    "hourly_departures_by_station": stations.hourly_departures_by_station_job,
    "round_trip_share": stations.round_trip_share_job,
    "commute_pairs": stations.commute_pairs_job,
    "station_catalog": stations.station_catalog_job,
    "station_name_history": stations.station_name_history_job,
    "station_coordinate_conflicts": stations.station_coordinate_conflicts_job,
    "route_distance_speed": stations.route_distance_speed_job,
    "station_rebalancing_needs": stations.station_rebalancing_needs_job,
    "rebalancing_haul_plan": stations.rebalancing_haul_plan_job,
    "bike_daily_usage": bikes.bike_daily_usage_job,
    "bike_relocation_gaps": bikes.bike_relocation_gaps_job,
    "bike_lifetime_summary": bikes.bike_lifetime_summary_job,
    "dormant_bikes": bikes.dormant_bikes_job,
    "implausible_trip_report": bikes.implausible_trip_report_job,
    "trip_duration_percentiles": bikes.trip_duration_percentiles_job,
    "store_load_diff": keyed.store_load_diff_job,
    "peak_rides_under_way": stock.peak_rides_under_way_job,
    "bike_double_bookings": stock.bike_double_bookings_job,
    "station_stock_needs": stock.station_stock_needs_job,
    "station_overnight_bikes": stock.station_overnight_bikes_job,
    "station_outage_spans": stock.station_outage_spans_job,
    "ride_store_rekey": keyed.ride_store_rekey_job,
    "weather_sensitivity_by_station_matched": ridership.weather_sensitivity_matched_job,
    "rain_riding_by_age": ridership.rain_riding_by_age_job,
    "trip_warehouse_build": warehouse.trip_warehouse_build_job,
    "file_load_audit": quality.file_load_audit_job,
    "late_arrival_report": quality.late_arrival_report_job,
    "duplicate_line_report": quality.duplicate_line_report_job,
    "start_time_layout_profile": quality.start_time_layout_profile_job,
    "birth_year_profile": quality.birth_year_profile_job,
    "trip_line_quarantine": quality.trip_line_quarantine_job,
    "weather_line_quarantine": quality.weather_line_quarantine_job,
    "weather_revision_diff": quality.weather_revision_diff_job,
    "weather_monthly_summary": quality.weather_monthly_summary_job,
    "trips_csv_ingest": ingest.trips_csv_ingest_job,
    "weather_csv_ingest": ingest.weather_csv_ingest_job,
    "trip_table_append": ingest.trip_table_append_job,
    "keyed_trips_incremental": ingest.keyed_trips_incremental_job,
    "trip_weather_enrichment": ingest.trip_weather_enrichment_job,
    "stored_table_reports": runs.stored_table_reports_job,
    "weather_revision_backfill": runs.weather_revision_backfill_job,
    "approx_distinct_bikes_per_day": sketches.approx_distinct_bikes_per_day_job,
    "approx_duration_quantiles": sketches.approx_duration_quantiles_job,
    "approx_heavy_routes": sketches.approx_heavy_routes_job,
    "sampled_monthly_ridership": sketches.sampled_monthly_ridership_job,
    "approx_distinct_routes_per_month": sketches.approx_distinct_routes_per_month_job,
    "station_pagerank": network.station_pagerank_job,
    "station_components": network.station_components_job,
    "station_hop_distance": network.station_hop_distance_job,
    "station_clusters": network.station_clusters_job,
    "station_communities": network.station_communities_job,
    "daily_ridership_forecast": models.daily_ridership_forecast_job,
    "user_type_classifier": models.user_type_classifier_job,
    "trip_duration_estimate": models.trip_duration_estimate_job,
    "station_demand_forecast": models.station_demand_forecast_job,
}
