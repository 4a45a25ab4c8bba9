"""Review volume and rating metrics per business.

Window functions run over monthly or daily aggregates, not raw reviews, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.functions.dates import written_at
from starsift.functions.ratings import (
    finite_or_null,
    is_finite,
    round_half_even,
    round_half_up,
)
from starsift.operators.categories import star_totals
from starsift.operators.ranking import ranking_order, top_k
from starsift.operators.visits import count_reviews_per_pair


def business_review_counts(reviews: DataFrame) -> DataFrame:
    """Return ``n_reviews`` per ``business_id``. Null ids form a single group."""
    return reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))


def businesses_above_threshold(reviews: DataFrame, threshold: int) -> DataFrame:
    """Return businesses with strictly more than ``threshold`` reviews, in no particular order."""
    return business_review_counts(reviews).filter(F.col("n_reviews") > threshold)


def top_users_per_business(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users per business by review count."""
    top = top_k(
        count_reviews_per_pair(reviews),
        k,
        ranking_order("n_reviews", "user_id"),
        within=["business_id"],
    )
    return top.select("business_id", "position", "user_id", "n_reviews")


def business_ratings(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews, distinct users and mean finite stars (raw, half-even, half-up) per non-null business id."""
    stars = finite_or_null("stars")
    return (
        reviews.filter(F.isnotnull("business_id"))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_reviewers"),
            F.count(stars).alias("n_ratings"),
            F.avg(stars).alias("mean_stars"),
        )
        .withColumns(
            {
                "stars_half_even": round_half_even("mean_stars"),
                "stars_half_up": round_half_up("mean_stars"),
            }
        )
    )


def business_rating_history(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute the monthly, trailing and cumulative mean rating for each month in which a business was rated."""

    def mean_over(window: WindowSpec) -> Column:
        return F.sum("star_sum").over(window) / F.sum("n_ratings").over(window)

    monthly = _monthly_totals(reviews)
    month_number = F.substring("review_month", 1, 4).cast("int") * 12 + F.substring(
        "review_month", 6, 2
    ).cast("int")
    business_window = Window.partitionBy("business_id").orderBy("month_number")
    cumulative_window = business_window.rangeBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("month_number", month_number).select(
        "business_id",
        "review_month",
        "n_ratings",
        (F.col("star_sum") / F.col("n_ratings")).alias("mean_stars"),
        mean_over(business_window.rangeBetween(1 - trailing_months, 0)).alias(
            "trailing_mean_stars"
        ),
        F.sum("n_ratings").over(cumulative_window).alias("n_to_date"),
        mean_over(cumulative_window).alias("mean_to_date"),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, baseline_days: int = 28
) -> DataFrame:
    """Find days on which a business's review count is at least ``factor`` times its mean over the preceding days.

    Reviews are counted by distinct ``review_id``, so duplicate deliveries and edits don't trigger a burst.
    """
    daily = (
        reviews.withColumn("review_day", written_at("date").cast("date"))
        .dropna(subset=["business_id", "review_day"])
        .groupBy("business_id", "review_day")
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_reviewers"),
        )
    )
    baseline = (
        Window.partitionBy("business_id")
        .orderBy(F.unix_date("review_day"))
        .rangeBetween(-baseline_days, -1)
    )
    n_reviews = F.col("n_reviews")
    return (
        daily.withColumn("n_before", F.zeroifnull(F.sum(n_reviews).over(baseline)))
        .filter(
            (n_reviews >= min_reviews)
            & (baseline_days * n_reviews >= factor * F.col("n_before"))
        )
        .select("business_id", "review_day", "n_reviews", "n_before", "n_reviewers")
    )


def rating_shifts(
    reviews: DataFrame,
    min_ratings: int = 10,
    min_shift: float = 0.75,
    alpha: float = 0.05,
) -> DataFrame:
    """Detect businesses with a sustained rise or fall in rating, and the month in which it began.

    The change point is the month that gives the best least-squares split of the ratings into two segments of at least
    ``min_ratings`` each. It is reported if all of the following hold:

    * The segment means differ by at least ``min_shift``.
    * The split is statistically significant, given the business's rating variance and the number of months tested.
      The expected false positive rate across businesses is at most ``alpha``.
    * The shift persists: the mean of the last months covering ``min_ratings`` is closer to the new level, and that of
      the first such months to the old level. This excludes temporary dips and the recoveries from them.
    """
    business_window = Window.partitionBy("business_id")
    preceding_window = business_window.orderBy("from_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_total, stars_total, squares_total = (
        F.sum(name).over(business_window) for name in ("n", "stars", "squares")
    )
    n_before, stars_before = (
        F.sum(name).over(preceding_window) for name in ("n", "stars")
    )
    splits = (
        reviews.filter(
            F.isnotnull("business_id")
            & written_at("date").isNotNull()
            & is_finite("stars")
        )
        .groupBy("business_id", F.substring("date", 1, 7).alias("from_month"))
        .agg(
            F.count("*").alias("n"),
            F.sum("stars").alias("stars"),
            F.sum(F.col("stars") ** 2).alias("squares"),
        )
        .select(
            "business_id",
            "from_month",
            n_before.alias("n_before"),
            (stars_before / n_before).alias("mean_before"),
            (n_total - n_before).alias("n_after"),
            ((stars_total - stars_before) / (n_total - n_before)).alias("mean_after"),
            (squares_total / n_total - (stars_total / n_total) ** 2).alias("variance"),
        )
        .filter(F.least("n_before", "n_after") >= min_ratings)
    )
    shift = F.col("mean_after") - F.col("mean_before")
    midpoint = (F.col("mean_after") + F.col("mean_before")) / 2
    explained_sum_squares = F.round(
        shift**2 / (1 / F.col("n_before") + 1 / F.col("n_after")), 6
    )
    best_splits = splits.groupBy("business_id").agg(
        F.min_by(
            F.struct(*splits.columns[1:]),
            F.struct(-explained_sum_squares, "from_month"),
        ).alias("split"),
        F.count("*").alias("n_tried"),
        F.min_by("mean_before", "from_month").alias("at_first"),
        F.max_by("mean_after", "from_month").alias("at_last"),
    )
    # The probability that a single split has a z-score beyond z is at most exp(-z^2 / 2).
    is_significant = explained_sum_squares >= F.col("variance") * 2 * F.log(
        F.col("n_tried") / alpha
    )
    persists = (
        F.round(
            F.least(
                (F.col("at_last") - midpoint) * shift,
                (midpoint - F.col("at_first")) * shift,
            ),
            9,
        )
        > 0
    )
    shifts = best_splits.select("*", "split.*").filter(
        (F.abs(shift) >= min_shift) & is_significant & persists
    )
    return shifts.select(splits.drop("variance").columns)


def _monthly_totals(reviews: DataFrame) -> DataFrame:
    valid_reviews = reviews.filter(
        F.isnotnull("business_id") & written_at("date").isNotNull()
    )
    return star_totals(valid_reviews, F.substring("date", 1, 7).alias("review_month"))
