"""End-to-end jobs over a data folder of Parquet tables.

Every job takes ``(spark, data_dir)`` plus optional parameters, reads the
tables it needs from ``data_dir`` and returns a DataFrame.  Jobs whose output
is a file (CSV, text report, table) write it under ``out_dir`` -- by default a
fresh folder below the session's checkpoint directory -- and return the
written data read back.
"""

from vireo.plans import loads, reviews, streams, video

# Every job by name.
JOBS = {
    name: getattr(module, name)
    for module, names in [
        (loads, ["load_product_reviews", "load_product_meta", "load_video_ratings", "load_video_holdout"]),
        (reviews, ["product_rating_report", "brand_rating_report", "reviewer_baskets", "product_baskets",
                   "frequent_products_by_reviewer", "frequent_reviewers_by_product", "pair_candidate_support",
                   "product_association_rules", "frequent_sets_by_year",
                   "frequent_brand_sets", "similar_reviewed_products", "similar_reviewed_products_lsh",
                   "cosine_similar_reviewed_products", "also_bought_support", "similar_products_truth_quality", "reviewer_cooccurrence_edges", "reviewer_graph_components",
                   "reviewer_graph_betweenness", "reviewer_communities"]),
        (video, ["video_item_avg_rating", "rating_matrix", "training_ratings", "user_rating_stats",
                 "user_pearson_weights", "user_cf_predictions", "user_cf_rmse", "user_cf_error_histogram",
                 "als_predictions", "als_grid_rmse", "als_holdout_rmse", "als_error_histogram",
                 "als_fixed_predictions", "recommended_games", "recommender_comparison",
                 "item_rater_sets", "minhash_signatures", "lsh_band_candidates",
                 "hyperplane_signatures", "exact_jaccard_pairs", "exact_cosine_pairs", "jaccard_similar_items",
                 "cosine_similar_items", "jaccard_lsh_quality", "cosine_lsh_quality", "frequent_video_sets",
                 "user_cooccurrence_edges", "user_graph_components", "user_graph_shortest_paths",
                 "user_graph_betweenness", "edge_betweenness_report", "community_detection_report",
                 "community_sweep_levels", "community_game_profile"]),
        (streams, ["ingest_post_stream", "parse_user_id_stream", "hashtag_counts_by_arrival",
                   "hashtag_counts_by_event_time", "trending_hashtags", "trending_hashtags_by_event_time",
                   "running_avg_post_length", "deduplicated_posts", "visits_by_user", "active_users_by_window",
                   "visit_sessions", "users_by_period", "games_among_visitors", "distinct_user_estimate", "fm_sketch_estimate",
                   "distinct_users_exact", "distinct_users_approx"]),
    ]
    for name in names
}
