"""The names of the warehouse tables that jobs write and reports read."""

RESULTS = "raw.results"
PROFILE_HISTORY = "raw.profiles"
PROFILE_CLASSIFICATIONS = "raw.profiles__last_four_classifications"
MUNICIPALITIES = "core.ref_municipalities"
ALIASES = "core.ref_municipalities_aliases"
DIMENSION = "core.dim_bathing_waters"
FACT = "core.fact_water_samples"
SEASON_BOUNDS = "core.int_effective_season_bounds"
BACTERIA_MART = "mart.mart_weekly_bacteria_metrics"
BLOOM_MART = "mart.mart_weekly_bloom_metrics"

# Maps each source table in a data folder to its warehouse table.
TABLE_NAME_MAP = {
    "raw_results": RESULTS,
    "raw_profiles": PROFILE_HISTORY,
    "raw_classifications": PROFILE_CLASSIFICATIONS,
    "municipality_master": MUNICIPALITIES,
    "municipality_aliases": ALIASES,
}
