"""Learned models over loan histories: late-return risk and recommendations.

The risk model trains with Spark ML on the executors; the recommender is
learned from loan counts with DataFrame operations. Features are built with
DataFrame expressions, and nothing is collected to the driver except the
fitted model's coefficients and category labels (bounded by the number of
categories and branches) and single numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_lit
from shelfwise.operators.loans import distinct_loans, returns_per_loan
from shelfwise.sources.sinks import stored

_NUMERIC = ["price", "member_loans", "tenure_days", "account_loans_log", "issue_month", "issue_weekday"]


def loan_features(issued: DataFrame, returns: DataFrame, members: DataFrame, books: DataFrame,
                  employees: DataFrame, seed: int = 17) -> DataFrame:
    """One row per dated loan with model features, ``first_return_date`` and ``returned``, whether any return names it.

    Copy: category and rental price. Member: number of loans and days since
    registration at issue. Account: its branch and (log) number of loans
    handled, which singles out the self-service kiosk. Calendar: month and
    weekday of issue. ``split`` is a number below 1000 drawn from the loan's id
    and ``seed``, to set loans aside for tests.

    Training reads its input many times, so the rows are stored. On the way
    loans move once each to their returns, copies and members; the accounts
    are stored first, so Spark knows that they are few and sends them to the loans.
    Only open loans are ever listed, so only they keep the ids of loan, member and copy.
    The other loans, nearly all, drop each id after its last use: ids take up most of a row.
    """
    dated = issued.select("issued_id", "issued_member_id", "issued_date", "issued_book_isbn",
                          "issued_emp_id").filter(F.col("issued_date").isNotNull())
    is_open = ~F.col("returned")
    loans = stored(distinct_loans(dated.repartition("issued_id")).join(returns_per_loan(returns), "issued_id", "left")
                   .withColumn("returned", F.col("return_rows").isNotNull())
                   .withColumn("split", F.pmod(F.xxhash64("issued_id", F.lit(seed)), F.lit(1000)).cast("short"))
                   .withColumn("issued_id", F.when(is_open, F.col("issued_id"))).drop("return_rows"),
                   "dated-loans", codec="zstd")
    m = (loans.filter(F.col("issued_member_id").isNotNull()).groupBy("issued_member_id")
         .agg(F.count(F.lit(1)).alias("member_loans"))
         .join(members.select(F.col("member_id").alias("issued_member_id"), "reg_date"), "issued_member_id", "left"))
    e = stored(loans.filter(F.col("issued_emp_id").isNotNull()).groupBy("issued_emp_id")
               .agg(F.count(F.lit(1)).alias("account_loans"))
               .join(employees.select(F.col("emp_id").alias("issued_emp_id"), "branch_id"), "issued_emp_id", "left"),
               "loan-accounts")
    b = books.select(F.col("isbn").alias("issued_book_isbn"), "category", F.col("rental_price").cast("double").alias("price"))
    f = (loans.join(b, "issued_book_isbn", "left")
         .withColumn("issued_book_isbn", F.when(is_open, F.col("issued_book_isbn")))
         .join(m, "issued_member_id", "left").join(e, "issued_emp_id", "left"))
    return stored(f.select(
        "issued_id", F.when(is_open, F.col("issued_member_id")).alias("issued_member_id"), "issued_date",
        "issued_book_isbn", "first_return_date", "returned", "split",
        F.coalesce("category", F.lit("(none)")).alias("category"),
        F.coalesce("branch_id", F.lit("(none)")).alias("branch_id"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("member_loans", F.lit(0)).cast("double").alias("member_loans"),
        F.coalesce(F.datediff("issued_date", "reg_date"), F.lit(0)).cast("double").alias("tenure_days"),
        F.log1p(F.coalesce("account_loans", F.lit(0))).alias("account_loans_log"),
        F.month("issued_date").cast("double").alias("issue_month"),
        F.dayofweek("issued_date").cast("double").alias("issue_weekday")), "loan-features")


def _risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["category", "branch_id"], outputCols=["_cat_i", "_br_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cat_i", "_br_i"], outputCols=["_cat_v", "_br_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_cat_v", "_br_v", *_NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def late_return_training_set(features: DataFrame, days: int = 30) -> DataFrame:
    """Closed loans labelled 1 when the first return came more than ``days`` days after issue."""
    closed = features.withColumn("_days", F.datediff("first_return_date", "issued_date"))
    return closed.filter(F.col("_days") >= 0).withColumn("label", (F.col("_days") > days).cast("double"))


def fit_late_return_model(training: DataFrame):
    return _risk_pipeline().fit(training)


def late_return_risk(issued: DataFrame, returns: DataFrame, members: DataFrame, books: DataFrame,
                     employees: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Score every open loan with the learned probability of running past ``days`` days.

    The model is a logistic regression trained on closed loans. Open loans
    are those no return names; ``days_open`` is measured to ``as_of`` and
    ``already_overdue`` marks loans past the limit whatever the score.
    """
    features = loan_features(issued, returns, members, books, employees)
    model = fit_late_return_model(late_return_training_set(features, days))
    scored = model.transform(features.filter(~F.col("returned")))
    risk = vector_to_array("probability")[1]
    days_open = F.datediff(date_lit(as_of), F.col("issued_date"))
    return scored.select("issued_id", "issued_member_id", "issued_book_isbn", "issued_date",
                         days_open.alias("days_open"), risk.alias("late_risk"),
                         (risk >= 0.5).alias("predicted_late"), (days_open > days).alias("already_overdue"))


def borrowing_matrix(issued: DataFrame, books: DataFrame) -> DataFrame:
    """(member_id, isbn, category, loans) for loans of known copies by known members; a missing category is ``(none)``.

    The loans are dealt by copy once, which serves to drop repeated rows, to find the category and to count.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_member_id", "issued_book_isbn")
                           .filter(F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull())
                           .repartition("issued_book_isbn"))
    known = books.select(F.col("isbn").alias("issued_book_isbn"), F.coalesce("category", F.lit("(none)")).alias("category"))
    return (loans.join(known, "issued_book_isbn")
                 .groupBy(F.col("issued_member_id").alias("member_id"), F.col("issued_book_isbn").alias("isbn"), "category")
                 .agg(F.count(F.lit(1)).alias("loans")))


def _most_lent(lent: DataFrame, k: int, depth: int) -> tuple[DataFrame, int]:
    """The most lent copies of each category with their ``place``, so many that ``k`` of them are new to every member.

    Also returns how many copies a category has at most. ``depth`` is the first number tried; it doubles as needed.
    """
    popularity = stored(lent.groupBy("category", "isbn").agg(F.sum("loans").alias("popularity")), "popularity")
    order = Window.partitionBy("category").orderBy(F.desc("popularity"), "isbn")
    while True:
        ranked = stored(popularity.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= depth),
                        "most-lent")
        known = (lent.join(ranked, ["category", "isbn"]).groupBy("member_id", "category").count()
                 .agg(F.max("count")).first()[0] or 0)
        if known + k <= depth:
            return ranked, depth
        depth *= 2


def book_recommendations(issued: DataFrame, books: DataFrame, members: DataFrame, k: int = 5,
                         depth: int = 1024) -> DataFrame:
    """Top ``k`` copies per member that the member has not borrowed.

    Learned from all borrowing: a copy's popularity is its number of loans,
    a member's affinity to a category is their number of loans in it, and
    ``score = affinity(member, category of copy) * popularity(copy)``, ties
    to the smaller ISBN. Members with fewer than ``k`` such copies, new ones
    among them, also get the most lent copies of other categories, with score 0.

    The answer is exact without scoring every member against the catalogue:
    within one category the order is the same for every member, so only the
    ``k`` most lent copies that a member hasn't borrowed can be among their
    best. They are read off the category's list of most lent copies, which is
    short and sent to the members (``depth`` is the length tried first). The
    lists come in lengths of powers of two, and a member gets the shortest that
    is sure to hold ``k`` new copies. So loans move once to their copy and once
    to their member, and there is one row per member and category.
    """
    lent = stored(borrowing_matrix(issued, books), "borrowing")
    ranked, depth = _most_lent(lent, k, depth)
    longest = depth.bit_length()
    lists = (ranked.withColumn("size", F.explode(F.sequence(F.ceil(F.log2("place")).cast("int"), F.lit(longest))))
             .groupBy("category", "size")
             .agg(F.sort_array(F.collect_list(F.struct("place", "popularity", "isbn"))).alias("copies")))
    taste = (lent.join(F.broadcast(ranked.select("category", "isbn", "place")), ["category", "isbn"], "left")
             .select("member_id", "category", "loans", "place").repartition("member_id")
             .groupBy("member_id", "category")
             .agg(F.sum("loans").alias("affinity"), F.collect_list("place").alias("known"))
             .withColumn("size", F.ceil(F.log2(F.size("known") + k)).cast("int")))
    new = F.slice(F.filter("copies", lambda c: ~F.array_contains("known", c["place"])), 1, k)
    best = (taste.join(F.broadcast(lists), ["category", "size"])
            .select("member_id", "category", F.transform(new, lambda c: F.struct(
                (-F.col("affinity") * c["popularity"]).cast("double").alias("below"), c["isbn"].alias("isbn"))).alias("best"))
            .groupBy("member_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"),
                                      F.collect_list("category").alias("categories")))
    # a member with fewer than k new copies has all those of their categories, so the others come from elsewhere
    others = (ranked.filter(F.col("place") <= k)
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("popularity")).alias("below"), "isbn", "category"))).alias("others"))
              .withColumn("short", F.lit(True)))
    lists_of = (members.select("member_id").filter(F.col("member_id").isNotNull()).distinct().join(best, "member_id", "left")
                .withColumn("best", F.coalesce("best", F.expr("cast(array() as array<struct<below: double, isbn: string>>)")))
                .withColumn("categories", F.coalesce("categories", F.expr("cast(array() as array<string>)")))
                .withColumn("short", F.size("best") < k).join(F.broadcast(others), "short", "left"))
    elsewhere = F.transform(F.filter("others", lambda c: ~F.array_contains("categories", c["category"])),
                            lambda c: F.struct(F.lit(0.0).alias("below"), c["isbn"].alias("isbn")))
    full = F.when(F.col("short"), F.concat("best", F.slice(elsewhere, F.lit(1), F.lit(k) - F.size("best")))).otherwise(F.col("best"))
    titles = stored(ranked.select("isbn").distinct().join(books.select("isbn", "book_title"), "isbn"), "titles")
    return (lists_of.select("member_id", F.posexplode(full).alias("place", "copy"))
            .select("member_id", (F.col("place") + 1).alias("rank"), "copy.isbn", F.abs("copy.below").alias("score"))
            .join(F.broadcast(titles), "isbn")
            .select("member_id", "rank", "isbn", "book_title", "score"))


BOOK_RECOMMENDATIONS_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_member_id, issued_book_isbn FROM issued_status
           WHERE issued_member_id IS NOT NULL),
m AS (SELECT l.issued_member_id AS member_id, l.issued_book_isbn AS isbn, count(*) AS loans
      FROM l JOIN books b ON b.isbn = l.issued_book_isbn GROUP BY ALL),
c AS (SELECT m.*, coalesce(b.category, '(none)') AS cat FROM m JOIN books b ON b.isbn = m.isbn),
pop AS (SELECT cat, isbn, sum(loans) AS pop FROM c GROUP BY ALL),
aff AS (SELECT member_id, cat, sum(loans) AS aff FROM c GROUP BY ALL),
s AS (SELECT u.member_id, p.isbn, (coalesce(a.aff, 0) * p.pop)::DOUBLE AS score, p.pop
      FROM (SELECT DISTINCT member_id FROM members) u CROSS JOIN pop p
      LEFT JOIN aff a ON a.member_id = u.member_id AND a.cat = p.cat
      WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.member_id = u.member_id AND m.isbn = p.isbn)),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id
                                   ORDER BY score DESC, CASE WHEN score = 0 THEN -pop END, isbn) AS rank FROM s)
SELECT r.member_id, r.rank::INTEGER AS rank, r.isbn, b.book_title, r.score
FROM r JOIN books b ON b.isbn = r.isbn
WHERE r.rank <= 5
"""


def late_return_model_quality(issued: DataFrame, returns: DataFrame, members: DataFrame, books: DataFrame,
                              employees: DataFrame, days: int = 30, holdout: float = 0.2,
                              seed: int = 17) -> DataFrame:
    """Held-out quality of the late-return model, to judge whether to trust its scores.

    Closed loans are split by a seeded hash of their id into training and
    held-out loans. One row: loans in each part, the held-out share returned late
    (the base rate), and the model's held-out accuracy and area under the
    ROC curve. Evaluation runs on the executors.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = late_return_training_set(loan_features(issued, returns, members, books, employees, seed), days)
    held_out = F.col("split") < int(1000 * holdout)
    train, test = labelled.filter(~held_out), labelled.filter(held_out)
    model = fit_late_return_model(train)
    scored = model.transform(test).select("label", "prediction", "rawPrediction").persist()
    try:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored)
        stats = scored.agg(F.count(F.lit(1)).alias("holdout_loans"),
                           F.avg("label").alias("late_share"),
                           F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
        row = stats.select(F.lit(train.count()).alias("training_loans"), "holdout_loans", "late_share",
                           "accuracy", F.lit(float(auc)).alias("auc"))
        return issued.sparkSession.createDataFrame(row.collect(), row.schema)  # one row, computed while cached
    finally:
        scored.unpersist()
