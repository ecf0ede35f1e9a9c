"""Member registrations: finding people registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalized_text


def duplicate_member_candidates(members: DataFrame) -> DataFrame:
    """Members whose name and address match another member's once normalised.

    Normalisation is Unicode NFC, then lower case, then trimmed with inner
    white space collapsed, so case, spacing and composed or decomposed
    accents do not matter. One row per member in a group of two or more;
    ``group_key`` is the group's smallest ``member_id``. Groups are formed by
    aggregation and joined back, so a very large group is never gathered
    into one task.
    """
    norm = (members.select("member_id", normalized_text("member_name").alias("_n"),
                           normalized_text("member_address").alias("_a"))
                   .filter(F.col("_n").isNotNull() & F.col("_a").isNotNull()))
    groups = (norm.groupBy("_n", "_a").agg(F.min("member_id").alias("group_key"),
                                           F.count(F.lit(1)).alias("group_size"))
                  .filter(F.col("group_size") >= 2))
    return norm.join(groups, ["_n", "_a"], "inner").select("member_id", "group_key", "group_size")


def merged_members(members: DataFrame) -> DataFrame:
    """Registrations to remove (``member_id``) and the one of the same person that stays (``kept_id``)."""
    groups = duplicate_member_candidates(members)
    return (groups.filter(F.col("member_id") != F.col("group_key"))
            .select("member_id", F.col("group_key").alias("kept_id")).distinct())


def carry_loans(issued: DataFrame, merged: DataFrame) -> DataFrame:
    """Loans with each removed member's id replaced by the one that stays."""
    ids = merged.select(F.col("member_id").alias("issued_member_id"), "kept_id")
    return (issued.join(ids, "issued_member_id", "left")
            .withColumn("issued_member_id", F.coalesce("kept_id", "issued_member_id")).select(*issued.columns))


def moved_loans(issued: DataFrame, merged: DataFrame) -> DataFrame:
    """Per removed member, the number of loans that pass to the registration that stays."""
    counts = (issued.select("issued_id", F.col("issued_member_id").alias("member_id")).distinct()
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("loans_moved")))
    return merged.join(counts, "member_id", "left").fillna(0, ["loans_moved"])


# Reference SQL (DuckDB) for the same groups. The character class is the set
# of white space characters that Python's str.split() separates on.
_WHITE_SPACE = (r"[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def _normalized_sql(col: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({col})), '{_WHITE_SPACE}', ' ', 'g'))"


DUPLICATE_MEMBER_CANDIDATES_SQL = f"""
WITH n AS (SELECT member_id, {_normalized_sql('member_name')} AS nn, {_normalized_sql('member_address')} AS na
           FROM members),
g AS (SELECT nn, na, min(member_id) AS group_key, count(*) AS group_size FROM n
      WHERE nn IS NOT NULL AND na IS NOT NULL GROUP BY nn, na HAVING count(*) >= 2)
SELECT n.member_id, g.group_key, g.group_size FROM n JOIN g ON g.nn = n.nn AND g.na = n.na
"""

MERGE_DUPLICATE_MEMBERS_SQL = f"""
SELECT d.member_id, d.group_key AS kept_id,
       (SELECT count(DISTINCT issued_id) FROM issued_status i WHERE i.issued_member_id = d.member_id) AS loans_moved
FROM ({DUPLICATE_MEMBER_CANDIDATES_SQL}) d WHERE d.member_id <> d.group_key
"""
