"""What customers write about in reviews of late orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.plans.order_level import delivered_orders
from latelens.plans.places import without_accents
from latelens.session import materialize

#: Stands for the review itself among its words; no word is empty.
ANY = ""


def review_words(title: str, message: str) -> Column:
    """The distinct words of a review, without case and accents; a word is a run of letters."""
    text = F.lower(without_accents(F.concat_ws("\n", title, message)))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)))


def late_review_words(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Words by how many reviews of late and of other orders have them.

    ``keyness`` is the log-likelihood ratio: high where a word sets the two apart.
    A word counts once per review; reviews without words don't count.
    """
    written = (reviews.dropDuplicates(["review_id", "order_id"])
               .join(delivered_orders(orders).select("order_id", "days_late"), "order_id")
               .select((F.col("days_late") > 0).alias("late"),
                       review_words("review_comment_title", "review_comment_message").alias("words"))
               .where(F.size("words") > 0))
    counts = materialize(
        written.select("late", F.explode(F.concat("words", F.array(F.lit(ANY)))).alias("word"))
        .groupBy("word").agg(F.count_if("late").alias("late_reviews"), F.count_if(~F.col("late")).alias("other_reviews")),
        "review_words")
    total = counts.where(F.col("word") == ANY).first()
    late, other = (total.late_reviews, total.other_reviews) if total else (0, 0)

    with_word = F.col("late_reviews") + F.col("other_reviews")

    def cell(observed: Column, in_column: int, in_row: Column) -> Column:
        expected = in_row * F.lit(float(in_column)) / F.lit(float(late + other))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    keyness = sum((cell(F.col(c), n, with_word) + cell(F.lit(n) - F.col(c), n, F.lit(late + other) - with_word)
                   for c, n in (("late_reviews", late), ("other_reviews", other))), F.lit(0.0)) * 2

    def share(column: str, n: int) -> Column:
        return (F.col(column) * 100.0 / F.lit(n)) if n else F.lit(None).cast("double")

    return counts.where(F.col("word") != ANY).select(
        "word", "late_reviews", "other_reviews", share("late_reviews", late).alias("late_share"),
        share("other_reviews", other).alias("other_share"), F.round(keyness, 2).alias("keyness"))


# ---------------------------------------------------------------------------
# Check query in DuckDB over the raw tables.

LATE_REVIEW_WORDS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_delivered_customer_date >= strftime(
             strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS late
           FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
r AS (SELECT late, list_distinct(regexp_extract_all(lower(strip_accents(
        concat_ws(chr(10), review_comment_title, review_comment_message))), '\\p{L}+')) AS words
      FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews) v JOIN o ON v.order_id = o.order_id),
n AS (SELECT CAST(count(*) FILTER (late) AS DOUBLE) AS la, CAST(count(*) FILTER (NOT late) AS DOUBLE) AS ot,
        la + ot AS al FROM r WHERE len(words) > 0),
w AS (SELECT word, count(*) FILTER (late) AS a, count(*) FILTER (NOT late) AS b
      FROM (SELECT late, unnest(words) AS word FROM r) GROUP BY word)
SELECT word, a AS late_reviews, b AS other_reviews, 100.0 * a / la AS late_share, 100.0 * b / ot AS other_share,
  round(2 * (CASE WHEN a > 0 THEN a * ln(a * al / (la * (a + b))) ELSE 0 END
           + CASE WHEN b > 0 THEN b * ln(b * al / (ot * (a + b))) ELSE 0 END
           + CASE WHEN la > a THEN (la - a) * ln((la - a) * al / (la * (al - a - b))) ELSE 0 END
           + CASE WHEN ot > b THEN (ot - b) * ln((ot - b) * al / (ot * (al - a - b))) ELSE 0 END), 2) AS keyness
FROM w, n"""
