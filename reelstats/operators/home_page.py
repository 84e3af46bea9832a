"""Movies for each user's home page: stored recommendations, then popular movies, none that the user has rated.

Popular movies are numbered once. A user's rated movies, in that numbering, tell
which numbers are free, so no user is compared with the whole list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ranking import global_place, top_k_per_group


def stored_scores(store: DataFrame) -> DataFrame:
    """``(user_id, movie_id, score)`` of the store's readable rows, each pair once with its highest score."""
    digits = lambda name: F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.expr(f"try_cast({name} AS BIGINT)")).alias(name)
    rows = store.select(digits("user_id"), digits("movie_id"), F.expr("try_cast(predict_rating AS FLOAT)").alias("score"))
    return rows.na.drop().groupBy("user_id", "movie_id").agg(F.max("score").alias("score"))


def free_places(taken: DataFrame, k: int) -> DataFrame:
    """Per user, how many taken places come before the first, second ... ``k``-th free one.

    ``taken`` holds distinct ``(user_id, popularity)``, places counting from 1.
    """
    in_order = Window.partitionBy("user_id").orderBy("popularity")
    passed = taken.withColumn("free_before", F.col("popularity") - F.row_number().over(in_order))
    skipped = F.array(*[F.count_if(F.col("free_before") < n) for n in range(1, k + 1)])
    return passed.where(F.col("free_before") < k).groupBy("user_id").agg(skipped.alias("skipped"))


def home_pages(store: DataFrame, ratings: DataFrame, totals: DataFrame, k: int = 3) -> DataFrame:
    """``(user_id, place, movie_id, source)``: up to ``k`` different movies for every user of ``ratings`` and ``store``."""
    pairs = ["user_id", "movie_id"]
    rated = ratings.select(*pairs).na.drop().distinct()
    scores = stored_scores(store)
    users = ratings.select("user_id").na.drop().union(scores.select("user_id")).distinct()
    best_first = [F.col("score").desc(), "movie_id"]
    personal = top_k_per_group(scores.join(rated, pairs, "left_anti"), ["user_id"], best_first, k).drop("score")

    clicks = totals.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.max("total_click").alias("clicks"))
    popular = global_place(clicks, [F.col("clicks").desc(), "movie_id"], "popularity").select("movie_id", "popularity")
    taken = rated.union(personal.select(*pairs)).join(popular, "movie_id").select("user_id", "popularity")
    own = personal.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("own"))
    rest = (
        users.join(own, "user_id", "left").join(free_places(taken, k), "user_id", "left").na.fill(0, ["own"])
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(k)))).where(F.col("n") + F.col("own") <= k)
        .withColumn("popularity", (F.col("n") + F.coalesce(F.get("skipped", F.col("n") - 1), F.lit(0))).cast("int"))
        .join(popular, "popularity")
        .select("user_id", (F.col("own") + F.col("n")).alias("place"), "movie_id", F.lit("popular").alias("source"))
    )
    return personal.select("user_id", "place", "movie_id", F.lit("personal").alias("source")).unionByName(rest)
