"""Rating aggregates: product and brand means, the rating matrix, the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_avg_rating(ratings: DataFrame, item: str = "asin", rating: str = "overall") -> DataFrame:
    """Mean rating per item over every row (null when all ratings of the item are null).

    Every row counts, repeats included.  Partial aggregation runs before the
    shuffle, so a hot item costs one row per map task.
    """
    return ratings.groupBy(item).agg(F.avg(rating).alias("rating_avg"))


def brand_avg_rating(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Mean review rating per brand, label with commas removed, sorted by brand as written.

    Every (review, metadata row) match counts: a product crawled twice counts
    each review once under each crawl's brand.  Null and empty brands and null
    means are dropped; whitespace-only brands stay.  Grouping is on the brand
    exactly as written; the comma removal happens after grouping and sorting,
    so two brands may share a label and stay two rows.
    """
    joined = (reviews.select("asin", "overall")
              .join(meta.select("asin", "brand")
                    .where(F.col("brand").isNotNull() & (F.col("brand") != "")), "asin"))
    means = (joined.groupBy("brand").agg(F.avg("overall").alias("rating_avg"))
             .where(F.col("rating_avg").isNotNull()))
    return (means.orderBy("brand")
            .select(F.translate("brand", ",", "").alias("brand"), "rating_avg"))


def item_rating_summary(ratings: DataFrame) -> DataFrame:
    """Number of valid (non-null) ratings and their mean per item."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("rating_avg")))


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One rating per (user_id, item_id): the mean of the pair's non-null ratings."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating")))


def holdout_split(matrix: DataFrame, holdout: DataFrame) -> DataFrame:
    """Training rows: every (user_id, item_id) of ``matrix`` not present in ``holdout``."""
    return matrix.join(holdout.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def user_rating_stats(train: DataFrame) -> DataFrame:
    """Sum, count and mean of each user's training ratings."""
    return (train.groupBy("user_id")
            .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
            .withColumn("mean", F.col("total") / F.col("n")))


def group_profile(members: DataFrame, matrix: DataFrame) -> DataFrame:
    """What each group of users has rated: community, item_id, n_members, n_raters, rating_avg.

    ``members`` (user_id, community) has one row per user, ``matrix`` one rating
    per user and item.  Groups that rated nothing have no row.
    """
    sizes = members.groupBy("community").agg(F.count("*").alias("n_members"))
    rated = (members.join(matrix, "user_id").groupBy("community", "item_id")
             .agg(F.count("*").alias("n_raters"), F.avg("rating").alias("rating_avg")))
    return rated.join(sizes, "community").select("community", "item_id", "n_members", "n_raters", "rating_avg")
