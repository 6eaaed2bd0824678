"""What buyers write in their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A letter of any script, and the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def distinct_words(*texts: str) -> Column:
    """The distinct lower-case words of several text columns; no word spans two of them, and NULL has none."""
    words = [F.regexp_extract_all(F.lower(F.coalesce(F.col(t), F.lit(""))), F.lit(WORD), F.lit(0)) for t in texts]
    return F.array_distinct(F.concat(*words))


def category_review_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and word: how many reviews use the word, and their mean score.

    ``reviews`` are clean reviews; those without a score are left out.  A review belongs to each
    distinct category among its order's lines with a known product (NULL is a category of its own),
    and counts once per category and word.  Texts are reduced to their distinct words before the
    join, and counts combine map-side, so neither a common word nor a large category fills a task.
    """
    categories = (items.select("order_id", "product_id")
                  .join(products.select("product_id", "product_category_name"), "product_id")
                  .groupBy("order_id").agg(F.collect_set(F.struct("product_category_name")).alias("_categories")))
    words = (reviews.where(F.col("review_score").isNotNull())
             .select("order_id", "review_score",
                     distinct_words("review_comment_title", "review_comment_message").alias("_words")))
    return (words.join(categories, "order_id")
            .select(F.explode("_categories.product_category_name").alias("product_category_name"), "_words", "review_score")
            .select("product_category_name", F.explode("_words").alias("word"), "review_score")
            .groupBy("product_category_name", "word")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score")))
