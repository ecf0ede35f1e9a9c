"""Cleaning the book catalog: one spelling per category, and a status that lets every copy be lent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalized_text, tidied_text
from shelfwise.operators.lending import reconcile_availability


def category_spellings(books: DataFrame) -> DataFrame:
    """Each ``category`` as stored, and its ``spelling``: the tidied one that most books of the category have.

    Categories that differ only in case, white space or Unicode form are one. On a
    tie the first spelling in code point order wins. Only different categories are
    compared, so a category with most of the books is one row here.
    """
    stored = (books.filter("category IS NOT NULL").groupBy("category").agg(F.count("*").alias("n"))
              .select("category", "n", tidied_text("category").alias("tidy"), normalized_text("category").alias("name")))
    chosen = (stored.groupBy("name", "tidy").agg(F.sum("n").alias("n"))
              .groupBy("name").agg(F.min_by("tidy", F.struct(-F.col("n"), "tidy")).alias("spelling")))
    return stored.join(chosen, "name").select("category", "spelling")


def catalog_changes(books: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Books whose category or status changes, before and after.

    'yes' and 'no' stay, whatever the loans say. Any other status, null included,
    becomes 'no' while a loan of the copy is open, else 'yes'.
    """
    invalid = ~F.coalesce(F.col("status").isin("yes", "no"), F.lit(False))
    # without a status of its own a copy that was never lent is available
    unclear = books.filter(invalid).withColumn("status", F.lit("yes"))
    states = reconcile_availability(unclear, issued, returns).select("isbn", F.col("status_after").alias("state"))
    after = books.join(category_spellings(books), "category", "left").join(states, "isbn", "left")
    return (after.select("isbn", F.col("category").alias("category_before"), F.col("spelling").alias("category_after"),
                         F.col("status").alias("status_before"), F.when(invalid, F.col("state")).otherwise(F.col("status")).alias("status_after"))
            .filter(~F.col("category_before").eqNullSafe(F.col("category_after")) | ~F.col("status_before").eqNullSafe(F.col("status_after"))))


def apply_changes(books: DataFrame, changes: DataFrame) -> DataFrame:
    """``books`` with the values of :func:`catalog_changes`."""
    new = changes.select("isbn", "category_after", "status_after", F.lit(True).alias("changed"))
    return (books.join(new, "isbn", "left")
            .withColumns({c: F.when(F.col("changed"), F.col(f"{c}_after")).otherwise(F.col(c)) for c in ("category", "status")})
            .select(*books.columns))


CLEAN_CATALOG_SQL = r"""
WITH c AS (SELECT category, trim(regexp_replace(nfc_normalize(category), '\s+', ' ', 'g')) AS tidy, count(*) AS n
           FROM books WHERE category IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT ON (name) name, tidy FROM (SELECT lower(tidy) AS name, tidy, sum(n) AS n FROM c GROUP BY 1, 2)
      ORDER BY name, n DESC, tidy),
o AS (SELECT DISTINCT issued_book_isbn AS isbn FROM issued_status i
      WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)),
a AS (SELECT b.isbn, b.category AS category_before, p.tidy AS category_after, b.status AS status_before,
             CASE WHEN b.status IN ('yes', 'no') THEN b.status WHEN o.isbn IS NOT NULL THEN 'no' ELSE 'yes' END AS status_after
      FROM books b LEFT JOIN c ON c.category = b.category LEFT JOIN p ON p.name = lower(c.tidy) LEFT JOIN o ON o.isbn = b.isbn)
SELECT * FROM a WHERE category_before IS DISTINCT FROM category_after OR status_before IS DISTINCT FROM status_after
"""
