"""Jobs over the product reviews (``product_reviews``) and metadata (``product_meta``).

Reviews and metadata are read under declared schemas.  Identifiers are
compared exactly (case-sensitive, no trimming) and string order is binary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.operators import evaluate, graph, lsh, ratings
from vireo.operators.itemsets import (association_rules, baskets, frequent_itemsets, itemset_report_lines, itemset_support,
                                      pair_candidate_support as pair_support)
from vireo.operators.setjoin import pair_overlap, similarity_join, token_sets
from vireo.plans.common import output_dir
from vireo.session import reliable
from vireo.sources import readers, writers


def _reviews(spark, data_dir):
    return readers.reviews(spark, data_dir)


# ---------------------------------------------------------- averages ---

def product_rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean star rating of every reviewed product; a headed CSV sorted by asin.

    Every review row counts, copies included; metadata is not read.
    """
    out = output_dir(spark, out_dir, "product_rating_report")
    means = reliable(ratings.item_avg_rating(_reviews(spark, data_dir).select("asin", "overall")))
    writers.write_csv(means, f"{out}/csv", ["asin"])
    return means


def brand_rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean review rating per brand (reviews joined to metadata); a headed CSV sorted by brand."""
    out = output_dir(spark, out_dir, "brand_rating_report")
    means = reliable(ratings.brand_avg_rating(_reviews(spark, data_dir), readers.product_meta(spark, data_dir)))
    # Already sorted by the brand as written; the label drops commas afterwards.
    writers.write_csv(means, f"{out}/csv")
    # The rows themselves: text files cannot tell an empty label from a missing one.
    return means


# ----------------------------------------------------------- baskets ---

def reviewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct products of each reviewer, sorted."""
    return baskets(_reviews(spark, data_dir), "reviewer_id", "asin")


def product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct reviewers of each product, sorted."""
    return baskets(_reviews(spark, data_dir), "asin", "reviewer_id")


def _report_itemsets(spark, itemsets, out):
    lines, counts = itemset_report_lines(itemsets)
    writers.write_lines(lines, f"{out}/report", ["size", "pos"])
    writers.write_csv(counts, f"{out}/counts", ["size"])


def frequent_products_by_reviewer(spark: SparkSession, data_dir: str, min_count: int = 50,
                                  out_dir: str | None = None) -> DataFrame:
    """Every set of products reviewed together by at least ``min_count`` reviewers.

    Also writes the itemset report (one line per size) and the count per size.
    """
    out = output_dir(spark, out_dir, "frequent_products_by_reviewer")
    rows = _reviews(spark, data_dir).select(F.col("reviewer_id").alias("basket_id"), F.col("asin").alias("item"))
    sets = frequent_itemsets(rows, min_count)
    _report_itemsets(spark, sets, out)
    return sets


def frequent_reviewers_by_product(spark: SparkSession, data_dir: str, min_count: int = 40,
                                  out_dir: str | None = None) -> DataFrame:
    """Every set of reviewers who reviewed at least ``min_count`` products in common.

    Also writes the itemset report (one line per size) and the count per size.
    """
    out = output_dir(spark, out_dir, "frequent_reviewers_by_product")
    rows = _reviews(spark, data_dir).select(F.col("asin").alias("basket_id"), F.col("reviewer_id").alias("item"))
    sets = frequent_itemsets(rows, min_count)
    _report_itemsets(spark, sets, out)
    return sets


def pair_candidate_support(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Reviewer-basket support of every pair of frequent products (may be 0)."""
    rows = _reviews(spark, data_dir).select(F.col("reviewer_id").alias("basket_id"), F.col("asin").alias("item"))
    return pair_support(rows, min_count)


def product_association_rules(spark: SparkSession, data_dir: str, min_count: int = 50, min_confidence: float = 0.5) -> DataFrame:
    """Which product reviewers of given products also review, with support, confidence and lift."""
    rows = _reviews(spark, data_dir).select(F.col("reviewer_id").alias("basket_id"), F.col("asin").alias("item"))
    n_baskets = rows.where("basket_id is not null and item is not null").agg(F.countDistinct("basket_id")).first()[0]
    return association_rules(frequent_itemsets(rows, min_count), n_baskets, min_confidence)


def frequent_sets_by_year(spark: SparkSession, data_dir: str, min_count: int = 50, sets: DataFrame | None = None) -> DataFrame:
    """How many reviewers reviewed every product of a set in each year.

    ``sets`` has one array ``items`` per row; by default it holds the products
    that at least ``min_count`` reviewers reviewed over all years.  Every set has
    a row for every year with a review (items, year, support, n_baskets), the
    last being the number of reviewers in that year.
    """
    rows = _reviews(spark, data_dir).select(
        "reviewer_id", F.col("asin").alias("item"), F.year("review_time").alias("year")).where(
        "reviewer_id is not null and item is not null and year is not null").distinct()
    if sets is None:
        sets = frequent_itemsets(rows.select(F.col("reviewer_id").alias("basket_id"), "item"), min_count)
    sets = reliable(sets.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct())
    yearly = rows.select(F.struct("reviewer_id", "year").alias("basket_id"), "item", "year")
    # One row per calendar year.
    years = rows.groupBy("year").agg(F.countDistinct("reviewer_id").alias("n_baskets")).collect()
    every = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(n).alias("n_baskets")) for y, n in years])
    if not years:
        return sets.select("items", F.lit(0).alias("year"), *[F.lit(0).cast("bigint").alias(c) for c in ("support", "n_baskets")]).where(F.lit(False))
    return (sets.select("items", F.explode(every).alias("y")).select("items", "y.*")
            .join(itemset_support(yearly, sets, by="year"), ["items", "year"], "left")
            .select("items", "year", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"), F.col("n_baskets").cast("bigint").alias("n_baskets")))


def reviewer_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basket_id = reviewer, item = brand) for every brand of every reviewed product."""
    meta = (readers.product_meta(spark, data_dir).select("asin", "brand")
            .where(F.col("brand").isNotNull() & (F.col("brand") != "")).distinct())
    return (_reviews(spark, data_dir).select("reviewer_id", "asin").join(meta, "asin")
            .select(F.col("reviewer_id").alias("basket_id"), F.col("brand").alias("item")))


def frequent_brand_sets(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Every set of brands reviewed together by at least ``min_count`` reviewers."""
    return frequent_itemsets(reviewer_brands(spark, data_dir), min_count)


# -------------------------------------------------------- similarity ---

def reviewer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's distinct reviewers as (set_id = asin, token = reviewer_id)."""
    return token_sets(_reviews(spark, data_dir), "asin", "reviewer_id")


def _as_asins(pairs):
    return pairs.select(F.col("set_a").alias("asin_a"), F.col("set_b").alias("asin_b"), "similarity")


def similar_reviewed_products(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All product pairs whose reviewer sets have Jaccard similarity >= threshold, exactly."""
    return _as_asins(similarity_join(reviewer_tokens(spark, data_dir), "jaccard", threshold))


def cosine_similar_reviewed_products(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All product pairs whose binary reviewer vectors have cosine similarity >= threshold, exactly."""
    return _as_asins(similarity_join(reviewer_tokens(spark, data_dir), "cosine", threshold))


def similar_reviewed_products_lsh(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                                  out_dir: str | None = None) -> DataFrame:
    """Min-hash LSH self-join (25 bands x 4 rows) of products by reviewer sets, exact scores.

    Writes the pairs as CSV without header, sorted by pair.
    """
    out = output_dir(spark, out_dir, "similar_reviewed_products_lsh")
    pairs = _as_asins(lsh.minhash_join(reviewer_tokens(spark, data_dir), "jaccard", threshold, 25, 4))
    writers.write_csv(pairs, f"{out}/pairs", ["asin_a", "asin_b"], header=False)
    schema = T.StructType([T.StructField("asin_a", T.StringType()), T.StructField("asin_b", T.StringType()),
                           T.StructField("similarity", T.DoubleType())])
    return writers.read_csv(spark, f"{out}/pairs", schema, header=False)


# ------------------------------------------------- given product pairs ---

def also_bought_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's also-bought links as distinct pairs asin_a < asin_b."""
    links = readers.product_meta(spark, data_dir).select("asin", F.explode("also_bought").alias("other"))
    return (links.where(F.col("asin") != F.col("other"))
            .select(F.least("asin", "other").alias("asin_a"), F.greatest("asin", "other").alias("asin_b")).distinct())


def also_bought_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers reviewed both products of each also-bought pair; 0 where nobody did."""
    pairs = reliable(also_bought_pairs(spark, data_dir))
    shared = pair_overlap(pairs.toDF("set_a", "set_b"), reviewer_tokens(spark, data_dir)).select(
        F.col("set_a").alias("asin_a"), F.col("set_b").alias("asin_b"), "overlap")
    return pairs.join(shared, ["asin_a", "asin_b"], "left").select(
        "asin_a", "asin_b", F.coalesce("overlap", F.lit(0)).cast("bigint").alias("support"))


def similar_products_truth_quality(spark: SparkSession, data_dir: str, truth_path: str | None = None,
                                   threshold: float = 0.5) -> DataFrame:
    """Precision and recall of the similar reviewed products against given true pairs.

    ``truth_path`` names a headed CSV file of id pairs; without it the shop's
    also-bought links are the truth.
    """
    if truth_path:
        given = readers.read_pairs(spark, truth_path, id_type="string")
        truth = given.select(F.least("item_a", "item_b").alias("asin_a"), F.greatest("item_a", "item_b").alias("asin_b"))
    else:
        truth = also_bought_pairs(spark, data_dir)
    return evaluate.pair_precision_recall(similar_reviewed_products(spark, data_dir, threshold), truth, ("asin_a", "asin_b"))


ALSO_BOUGHT_SUPPORT_SQL = """
WITH l AS (SELECT asin, unnest(also_bought) AS other FROM product_meta),
p AS (SELECT DISTINCT least(asin, other) AS asin_a, greatest(asin, other) AS asin_b FROM l WHERE asin <> other),
r AS (SELECT DISTINCT asin, reviewer_id FROM product_reviews)
SELECT asin_a, asin_b, (SELECT count(*) FROM r x JOIN r y USING (reviewer_id) WHERE x.asin = asin_a AND y.asin = asin_b) AS support
FROM p
"""


# ------------------------------------------------------------- graph ---

def reviewer_cooccurrence_edges(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Every two reviewers who reviewed at least ``min_shared`` of the same products."""
    return graph.cooccurrence_edges(_reviews(spark, data_dir), "reviewer_id", "asin", min_shared)


def _reviewer_graph(spark, data_dir, min_shared=7):
    return reliable(reviewer_cooccurrence_edges(spark, data_dir, min_shared).select("src", "dst"))


def reviewer_graph_components(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Connected components of the reviewer co-review graph, labelled by their smallest reviewer."""
    return graph.connected_components(_reviewer_graph(spark, data_dir, min_shared))


def reviewer_graph_betweenness(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Exact edge betweenness of the reviewer co-review graph."""
    return graph.edge_betweenness(_reviewer_graph(spark, data_dir, min_shared))


def reviewer_communities(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Best betweenness-sweep partition of the reviewer co-review graph."""
    members, _ = graph.betweenness_communities(reviewer_graph_betweenness(spark, data_dir, min_shared))
    return members


# ------------------------------------------------------ reference SQL ---
# Plain SQL over the raw tables stating what the jobs above return.

PRODUCT_RATING_REPORT_SQL = """
SELECT asin, avg(overall) AS rating_avg FROM product_reviews GROUP BY asin
"""

BRAND_RATING_REPORT_SQL = """
SELECT replace(brand, ',', '') AS brand, rating_avg FROM (
  SELECT m.brand, avg(r.overall) AS rating_avg
  FROM product_reviews r JOIN product_meta m ON r.asin = m.asin
  WHERE m.brand IS NOT NULL AND m.brand <> ''
  GROUP BY m.brand) g
WHERE rating_avg IS NOT NULL
"""

REVIEWER_BASKETS_SQL = """
SELECT reviewer_id, list_sort(list(DISTINCT asin)) AS items, CAST(count(DISTINCT asin) AS INTEGER) AS n_items
FROM product_reviews GROUP BY reviewer_id
"""

PRODUCT_BASKETS_SQL = """
SELECT asin, list_sort(list(DISTINCT reviewer_id)) AS items, CAST(count(DISTINCT reviewer_id) AS INTEGER) AS n_items
FROM product_reviews GROUP BY asin
"""

PAIR_CANDIDATE_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT reviewer_id, asin FROM product_reviews),
f AS (SELECT asin FROM b GROUP BY asin HAVING count(*) >= 50),
fb AS (SELECT b.* FROM b JOIN f USING (asin)),
pairs AS (SELECT x.asin AS item_a, y.asin AS item_b FROM f x JOIN f y ON x.asin < y.asin),
co AS (SELECT x.asin AS item_a, y.asin AS item_b, count(*) AS support
       FROM fb x JOIN fb y ON x.reviewer_id = y.reviewer_id AND x.asin < y.asin GROUP BY 1, 2)
SELECT p.item_a, p.item_b, CAST(coalesce(co.support, 0) AS BIGINT) AS support
FROM pairs p LEFT JOIN co USING (item_a, item_b)
"""

_REVIEWER_SETS = "WITH r AS (SELECT DISTINCT asin AS s, reviewer_id AS tok FROM product_reviews)"

SIMILAR_REVIEWED_PRODUCTS_SQL = _REVIEWER_SETS + """,
n AS (SELECT s, count(*) AS n FROM r GROUP BY s),
o AS (SELECT a.s AS asin_a, b.s AS asin_b, count(*) AS ov FROM r a JOIN r b ON a.tok = b.tok AND a.s < b.s GROUP BY 1, 2)
SELECT asin_a, asin_b, ov / (na.n + nb.n - ov) AS similarity
FROM o JOIN n na ON na.s = asin_a JOIN n nb ON nb.s = asin_b
WHERE ov / (na.n + nb.n - ov) >= 0.5
"""

COSINE_SIMILAR_REVIEWED_PRODUCTS_SQL = _REVIEWER_SETS + """,
n AS (SELECT s, count(*) AS n FROM r GROUP BY s),
o AS (SELECT a.s AS asin_a, b.s AS asin_b, count(*) AS ov FROM r a JOIN r b ON a.tok = b.tok AND a.s < b.s GROUP BY 1, 2)
SELECT asin_a, asin_b, ov / sqrt(na.n * nb.n) AS similarity
FROM o JOIN n na ON na.s = asin_a JOIN n nb ON nb.s = asin_b
WHERE ov / sqrt(na.n * nb.n) >= 0.5
"""

REVIEWER_COOCCURRENCE_EDGES_SQL = """
WITH r AS (SELECT DISTINCT reviewer_id, asin FROM product_reviews)
SELECT a.reviewer_id AS src, b.reviewer_id AS dst, count(*) AS shared
FROM r a JOIN r b ON a.asin = b.asin AND a.reviewer_id < b.reviewer_id
GROUP BY 1, 2 HAVING count(*) >= 7
"""

REVIEWER_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS v, dst AS w FROM ({REVIEWER_COOCCURRENCE_EDGES_SQL}) x
                     UNION ALL SELECT dst, src FROM ({REVIEWER_COOCCURRENCE_EDGES_SQL}) y),
reach(v, w) AS (SELECT DISTINCT v, v FROM e UNION SELECT reach.v, e.w FROM reach JOIN e ON reach.w = e.v)
SELECT v AS vertex, min(w) AS component FROM reach GROUP BY v
"""
