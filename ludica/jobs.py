"""Every job by name; each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from ludica.plans import (
    catalogue,
    credits,
    cube,
    filter_layout,
    games,
    histogram_lookup,
    incremental,
    master,
    matrix_credits,
    rank_refresh,
    ratings,
    runlog,
    shown_average,
    summaries,
    taste,
    vintages,
    wide_histograms,
)
from ludica.sources import export, loads
from ludica.streaming import ratings as streaming
from ludica.streaming import sessions

JOB_NAMES = {
    catalogue: ["top_mechanics", "most_themed", "theme_buckets", "top_pairs", "yearly_averages", "best_per_year",
                "quality_vs_popularity", "artist_counts", "mechanic_cooccurrence", "theme_trend_by_year",
                "mechanic_trend_by_year", "decade_summary", "best_per_mechanic", "rank_list_positions",
                "quality_popularity_fit", "sample_valid_games", "histogram_stats", "global_dense_rank_bayes"],
    credits: ["designer_leaderboard", "publisher_leaderboard", "credit_coverage", "creator_communities",
              "tokenize_credit_lines", "read_flag_matrices"],
    ratings: ["latest_user_ratings", "game_stats_from_ratings", "histogram_from_ratings", "histogram_drift",
              "user_activity", "rater_harshness", "daily_rating_volume", "bayes_average_from_ratings",
              "late_rating_report", "approx_distinct_raters", "approx_rating_quantiles", "game_rating_trend"],
    runlog: ["compare_variants", "overall_max_latency", "latency_min_max_pivot", "median_latency_per_query",
             "export_metrics_csv"],
    export: ["resolve_export_aliases", "detect_export_mechanics", "duplicate_game_report", "export_docs_disagreement"],
    loads: ["import_game_export", "load_game_docs", "import_manifest", "ingest_user_ratings", "profile_tables",
            "read_json_dump"],
    games: ["build_games", "merge_export_into_games", "clean_invalid_years", "write_clustered_games"],
    summaries: ["build_mechanic_stats", "build_theme_counts", "build_pair_stats", "build_pair_counts",
                "build_yearly_stats", "build_rank_cache", "refresh_all_summaries", "served_mechanics",
                "served_themes", "served_pairs", "served_years", "served_ranks"],
    streaming: ["streaming_game_ratings", "streaming_latest_ratings", "streaming_daily_counts"],
    sessions: ["streaming_rating_sessions"],
    vintages: ["resolve_dump_aliases", "game_history"],
    wide_histograms: ["rating_histogram_wide"],
    incremental: ["apply_partial_dump"],
    rank_refresh: ["rank_cache_refresh"],
    matrix_credits: ["pair_stats_from_matrices"],
    histogram_lookup: ["attach_histograms"],
    filter_layout: ["layout_games_for_filters"],
    master: ["master_games"],
    cube: ["catalogue_cube"],
    shown_average: ["ratings_against_shown_average"],
    taste: ["liked_together", "recommend_games"],
}

JOBS = {name: getattr(module, name) for module, names in JOB_NAMES.items() for name in names}
JOBS["union_dumps"] = vintages.combine_dumps
