"""Every job with reference SQL returns exactly what the SQL returns, on small and odd data."""

from __future__ import annotations

import pytest

from tests.helpers import duck_rows, rows_of
from vireo.plans import loads, reviews, streams, video

CASES = [
    ("load_product_reviews", loads.load_product_reviews, loads.LOAD_PRODUCT_REVIEWS_SQL),
    ("load_product_meta", loads.load_product_meta, loads.LOAD_PRODUCT_META_SQL),
    ("load_video_ratings", loads.load_video_ratings, loads.LOAD_VIDEO_RATINGS_SQL),
    ("load_video_holdout", loads.load_video_holdout, loads.LOAD_VIDEO_HOLDOUT_SQL),
    ("product_rating_report", reviews.product_rating_report, reviews.PRODUCT_RATING_REPORT_SQL),
    ("brand_rating_report", reviews.brand_rating_report, reviews.BRAND_RATING_REPORT_SQL),
    ("reviewer_baskets", reviews.reviewer_baskets, reviews.REVIEWER_BASKETS_SQL),
    ("product_baskets", reviews.product_baskets, reviews.PRODUCT_BASKETS_SQL),
    ("pair_candidate_support", reviews.pair_candidate_support, reviews.PAIR_CANDIDATE_SUPPORT_SQL),
    ("similar_reviewed_products", reviews.similar_reviewed_products, reviews.SIMILAR_REVIEWED_PRODUCTS_SQL),
    ("cosine_similar_reviewed_products", reviews.cosine_similar_reviewed_products,
     reviews.COSINE_SIMILAR_REVIEWED_PRODUCTS_SQL),
    ("reviewer_cooccurrence_edges", reviews.reviewer_cooccurrence_edges, reviews.REVIEWER_COOCCURRENCE_EDGES_SQL),
    ("reviewer_graph_components", reviews.reviewer_graph_components, reviews.REVIEWER_GRAPH_COMPONENTS_SQL),
    ("video_item_avg_rating", video.video_item_avg_rating, video.VIDEO_ITEM_AVG_RATING_SQL),
    ("rating_matrix", video.rating_matrix, video.RATING_MATRIX_SQL),
    ("training_ratings", video.training_ratings, video.TRAINING_RATINGS_SQL),
    ("user_rating_stats", video.user_rating_stats, video.USER_RATING_STATS_SQL),
    ("user_pearson_weights", video.user_pearson_weights, video.USER_PEARSON_WEIGHTS_SQL),
    ("user_cf_predictions", video.user_cf_predictions, video.USER_CF_PREDICTIONS_SQL),
    ("user_cf_rmse", video.user_cf_rmse, video.USER_CF_RMSE_SQL),
    ("user_cf_error_histogram", video.user_cf_error_histogram, video.USER_CF_ERROR_HISTOGRAM_SQL),
    ("item_rater_sets", video.item_rater_sets, video.ITEM_RATER_SETS_SQL),
    ("minhash_signatures", video.minhash_signatures, video.MINHASH_SIGNATURES_SQL),
    ("lsh_band_candidates", video.lsh_band_candidates, video.LSH_BAND_CANDIDATES_SQL),
    ("hyperplane_signatures", video.hyperplane_signatures, video.HYPERPLANE_SIGNATURES_SQL),
    ("exact_jaccard_pairs", video.exact_jaccard_pairs, video.EXACT_JACCARD_PAIRS_SQL),
    ("exact_cosine_pairs", video.exact_cosine_pairs, video.EXACT_COSINE_PAIRS_SQL),
    ("user_cooccurrence_edges", video.user_cooccurrence_edges, video.USER_COOCCURRENCE_EDGES_SQL),
    ("user_graph_components", video.user_graph_components, video.USER_GRAPH_COMPONENTS_SQL),
    ("visits_by_user", streams.visits_by_user, streams.VISITS_BY_USER_SQL),
    ("active_users_by_window", streams.active_users_by_window, streams.ACTIVE_USERS_BY_WINDOW_SQL),
    ("also_bought_support", reviews.also_bought_support, reviews.ALSO_BOUGHT_SUPPORT_SQL),
    ("ingest_post_stream", streams.ingest_post_stream, streams.INGEST_POST_STREAM_SQL),
    ("parse_user_id_stream", streams.parse_user_id_stream, streams.PARSE_USER_ID_STREAM_SQL),
    ("hashtag_counts_by_arrival", streams.hashtag_counts_by_arrival, streams.HASHTAG_COUNTS_BY_ARRIVAL_SQL),
    ("hashtag_counts_by_event_time", streams.hashtag_counts_by_event_time,
     streams.HASHTAG_COUNTS_BY_EVENT_TIME_SQL),
    ("running_avg_post_length", streams.running_avg_post_length, streams.RUNNING_AVG_POST_LENGTH_SQL),
    ("visit_sessions", streams.visit_sessions, streams.VISIT_SESSIONS_SQL),
    ("games_among_visitors", streams.games_among_visitors, streams.GAMES_AMONG_VISITORS_SQL),
    ("distinct_users_exact", streams.distinct_users_exact, streams.DISTINCT_USERS_EXACT_SQL),
    ("fm_sketch_estimate", streams.fm_sketch_estimate, streams.FM_SKETCH_ESTIMATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(job(spark, data_dir)) == duck_rows(data_dir, sql)
