"""Connected components, and the co-borrowing communities built on them.

:func:`connected_components` contracts any undirected edge list into stars by
turns: first every node passes its smallest neighbour to its larger
neighbours, then to its smaller ones. Each turn is a map-side-combined
minimum per node and one join, so a node with a third of all edges is never
gathered in one task, and a chain of n nodes settles in about log n turns.
There is no limit on the turns: the edge list always reaches a fixed point.
Each turn is written to the shared checkpoint folder, so the plan stays small
and a lost executor costs one turn.

Copies are linked when one member borrowed both. Per member, each copy is
linked to the member's smallest ISBN only, so edges stay linear in the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir
from shelfwise.sources.sinks import stored


def co_borrowing_edges(issued: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct (member, isbn) pairs of loans by a known member of a known copy; loans move once, to their copy."""
    pairs = (issued.select(F.col("issued_member_id").alias("member"), F.col("issued_book_isbn").alias("isbn"))
             .filter(F.col("member").isNotNull() & F.col("isbn").isNotNull()).repartition("isbn").distinct())
    return pairs.join(books.select("isbn"), "isbn", "left_semi").select("member", "isbn")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component for every node of an undirected edge list.

    ``edges`` has two columns of one orderable type. Self-links, repeated links
    and links with a null end are ignored. Returns ``node`` and ``component``
    for every node that has a link to another node.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    links = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint())
    state = None
    while True:
        # every node passes its smallest neighbour (or itself) to its larger neighbours
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        links = (links.select(F.col("lo").alias("hi"), F.col("hi").alias("larger")).join(smallest, "hi")
                 .select(F.col("larger").alias("hi"), F.col("m").alias("lo")).distinct())
        # every node passes its smallest neighbour to its smaller neighbours and keeps it itself
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        links = (links.join(least, "hi").filter(F.col("lo") > F.col("m"))
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(least.select("hi", F.col("m").alias("lo"))).distinct().checkpoint())
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select("lo").distinct().select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def numbered(values: DataFrame, seed: int = 42) -> tuple[DataFrame, int]:
    """The distinct values of a column with a ``number`` each, their hash, and the seed that gives no two the same."""
    column = values.columns[0]
    values = stored(values.distinct(), "values")
    while True:
        found = values.withColumn("number", F.xxhash64(column, F.lit(seed)))
        if found.groupBy("number").count().filter("count > 1").isEmpty():
            return found, seed
        seed += 1


def connected_copies(edges: DataFrame) -> DataFrame:
    """Per copy in ``edges``: ``group_id`` (smallest ISBN of its component) and ``group_size``.

    Copies are linked by number, since numbers move and compare faster than ISBNs.
    """
    edges = stored(edges, "borrowed-copies")
    copies, seed = numbered(edges.select("isbn"))
    by_member = edges.select("member", F.xxhash64("isbn", F.lit(seed)).alias("number")).repartition("member")
    first = by_member.groupBy("member").agg(F.min("number").alias("first"))
    components = connected_components(by_member.join(first, "member").select("number", "first"))
    labels = stored(copies.join(components, F.col("number") == F.col("node"), "left")
                    .select("isbn", F.coalesce("component", "number").alias("group")), "copy-groups")
    groups = labels.groupBy("group").agg(F.min("isbn").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return labels.join(groups, "group").select("isbn", "group_id", "group_size")


def co_borrowing_groups(issued: DataFrame, books: DataFrame) -> DataFrame:
    return connected_copies(co_borrowing_edges(issued, books))


# Reference SQL (DuckDB) stating the same components for tests. Unlike the job
# above it lists copy pairs per member, which is fine at test sizes.
CO_BORROWING_GROUPS_SQL = """
WITH RECURSIVE
l AS (SELECT DISTINCT issued_id, issued_member_id, issued_book_isbn FROM issued_status
      WHERE issued_member_id IS NOT NULL AND issued_book_isbn IN (SELECT isbn FROM books)),
e AS (SELECT DISTINCT issued_member_id AS member, issued_book_isbn AS isbn FROM l),
bb AS (SELECT DISTINCT a.isbn AS src, b.isbn AS dst FROM e a JOIN e b ON a.member = b.member),
cc(isbn, label) USING KEY (isbn) AS (
  SELECT DISTINCT isbn, isbn FROM e
  UNION
  SELECT bb.src, min(c.label) FROM recurring.cc c JOIN bb ON bb.dst = c.isbn
  JOIN recurring.cc s ON s.isbn = bb.src GROUP BY bb.src HAVING min(c.label) < min(s.label))
SELECT isbn, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM cc
"""
