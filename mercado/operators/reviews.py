"""Review reports over the raw reviews table, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions.expressions import floored_days, round_half_even, share
from mercado.functions.stats import box_stats, summary_stats, value_counts
from mercado.sources.schemas import ORDINAL

BAD_SCORE = 2


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Rows per non-null score, in score order: ``review_score, n``."""
    return value_counts(reviews, "review_score").orderBy("review_score")


def bad_review_rate(reviews: DataFrame, max_bad: int = BAD_SCORE) -> DataFrame:
    """One row, ``bad_review_rate``: share of rows scored at most ``max_bad``.

    A null score is not bad and stays in the denominator.
    """
    return reviews.agg(share(F.col("review_score") <= max_bad).alias("bad_review_rate"))


def review_line_pairs(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Every review paired with every delivery line of its order (inner match).

    An order with three lines and two reviews gives six pairs; reviews of
    orders without delivery lines drop out.
    """
    return (reviews.select("order_id", "review_score")
            .join(lines.select("order_id", "is_late", "delivery_delay_days"), "order_id"))


def line_score_by_lateness(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean score of late against on-time pairs: ``is_late, avg_score``."""
    return (review_line_pairs(reviews, lines).groupBy("is_late")
            .agg(F.avg("review_score").alias("avg_score")).orderBy("is_late"))


def line_delay_box_by_score(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Box statistics of delay per score over review-line pairs."""
    return box_stats(review_line_pairs(reviews, lines), "review_score", "delivery_delay_days")


def review_lag_stats(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Summary of whole days from delivery to review creation, negatives kept.

    Reviews meet orders of any status; repeated rows on either side multiply.
    """
    pairs = (reviews.select("order_id", "review_creation_date")
             .join(orders.select("order_id", "order_delivered_customer_date"), "order_id"))
    lag = floored_days("review_creation_date", "order_delivered_customer_date")
    return summary_stats(pairs, lag)


def bad_comment_stats(reviews: DataFrame, max_bad: int = BAD_SCORE) -> DataFrame:
    """One row: bad reviews with a comment, and mean comment length over all bad reviews.

    Length counts Unicode code points as stored; a missing message counts as
    0; the mean is rounded half-even to one place.
    """
    msg = F.col("review_comment_message")
    return (reviews.where(F.col("review_score") <= max_bad)
            .agg(F.count(msg).alias("n_with_comment"),
                 round_half_even(F.avg(F.char_length(F.coalesce(msg, F.lit("")))), 1)
                 .alias("avg_comment_length")))


def bad_comment_sample(reviews: DataFrame, n: int = 5, seed: int = 0,
                       max_bad: int = BAD_SCORE) -> DataFrame:
    """A reproducible sample of ``n`` bad-review comments: ``order_id, review_comment_message``.

    Candidates are ordered by a seeded hash of their content (then input
    position, which separates exact copies) and the first ``n`` are kept: a
    distributed top-n, so no candidate list is gathered anywhere.
    """
    candidates = reviews.where((F.col("review_score") <= max_bad)
                               & F.col("review_comment_message").isNotNull())
    key = F.xxhash64(F.lit(seed), "review_id", "order_id", "review_comment_message")
    order = [key]
    if ORDINAL in reviews.columns:
        order.append(F.col(ORDINAL))
    return (candidates.orderBy(*order).limit(n)
            .select("order_id", "review_comment_message"))


def bad_review_words(reviews: DataFrame) -> DataFrame:
    """Which words customers use in bad reviews more than in others.

    A word is a run of letters with their accents, in lower case; it counts once per comment.
    Returns for every word ``bad_reviews`` and ``other_reviews`` that have it, ``bad_rate``,
    and ``overall_bad_rate``, the bad share of all comments. A null score is not bad.
    """
    comments = (reviews.where(F.col("review_comment_message").isNotNull())
                .select(F.coalesce(F.col("review_score") <= BAD_SCORE, F.lit(False)).alias("bad"),
                        "review_comment_message"))
    found = F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    words = comments.select("bad", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    return (words.groupBy("word").agg(F.count_if("bad").alias("bad_reviews"),
                                      F.count_if(~F.col("bad")).alias("other_reviews"), share(F.col("bad")).alias("bad_rate"))
            .withColumn("overall_bad_rate", comments.agg(share(F.col("bad"))).scalar()))
