"""Every job of the library by name, for the command line."""

from __future__ import annotations

from tripyard.plans import audits, estimates, forecast, models, reports, staging, trips, unusual, warehouse

JOBS = {
    **{name: getattr(trips, name) for name in ("fhv_normalise", "fhvhv_normalise", "green_normalise", "yellow_normalise")},
    **{
        name: getattr(warehouse, name)
        for name in (
            "zone_dimension_load", "weather_load", "daily_weather_conditions", "fhv_trips_load", "taxi_trips_load",
            "warehouse_load",
        )
    },
    "unusual_days": unusual.unusual_days,
    "zone_demand_forecast": forecast.zone_demand_forecast,
    "staging_csv_export": staging.staging_csv_export,
    "staging_csv_import": staging.staging_csv_import,
    **{
        name: getattr(audits, name)
        for name in (
            "zone_borough_lookup", "company_licence_lookup", "base_company_lookup", "borough_list", "borough_zone_ids",
            "borough_zones", "landing_manifest", "pending_sources", "staging_audit", "feed_nan_census",
            "unsigned_range_check", "duplicate_trip_rows", "trip_validation_report", "quarantine_summary",
        )
    },
    **{
        name: getattr(reports, name)
        for name in (
            "trips_per_pickup_borough", "trips_by_feed_borough", "monthly_trips_by_feed", "monthly_company_trips",
            "company_market_share_rank", "borough_flow_matrix", "top_routes_per_month", "hourly_demand_profile",
            "top_zones_per_borough", "month_over_month_growth", "cumulative_trips_by_feed", "zone_daily_pickups",
            "fhv_base_activity", "daily_feed_share", "trip_duration_stats", "late_arrivals", "fare_per_mile_by_borough",
            "tip_rate_by_payment", "airport_trip_summary", "congestion_surcharge_revenue", "hv_driver_pay_share",
            "shared_ride_match_rate", "wav_fulfilment_rate", "pickup_wait_time", "revenue_by_borough_month",
            "fare_component_mismatch", "speed_outliers", "daily_trips_weather", "weather_impact_summary",
            "weather_gap_report", "licence_company_mismatch", "borough_daily_trips",
        )
    },
    **{
        name: getattr(estimates, name)
        for name in (
            "approx_distinct_routes", "fare_quantiles_approx", "wait_time_percentiles", "frequent_zone_pairs_approx",
            "zone_flow_rank", "route_travel_time",
        )
    },
    **{name: getattr(models, name) for name in ("zone_demand_clusters", "fare_estimate_model", "tip_prediction_model")},
}
