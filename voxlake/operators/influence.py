"""Who leads the opinion in a forum: ranks over who comments on whose topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_PER_JOB = 8


def comments_between(comments: DataFrame, topics: DataFrame) -> DataFrame:
    """Per forum, how many comments ``writer`` left on topics of ``poster``. People
    without a name and comments on one's own topic are left out."""
    def named(column: str):
        return F.col(column).isNotNull() & ~F.col(column).isin("", "Unknown")

    written = (comments.select("url", F.col("author").alias("writer")).where(named("writer"))
               .groupBy("url", "writer").agg(F.count(F.lit(1)).alias("comments")))
    posted = topics.select("url", "app_id", F.col("author").alias("poster")).where(named("poster"))
    return (written.join(posted, "url").where("writer <> poster")
            .groupBy("app_id", "writer", "poster").agg(F.sum("comments").alias("comments")))


def influential_posters(between: DataFrame, store: Callable[[DataFrame, str], DataFrame],
                        follow: float = 0.85, precision: float = 1e-10) -> DataFrame:
    """Everyone's share of attention in each forum; the shares of a forum add up to 1.

    A reader follows a comment to the topic's author with probability ``follow``, else
    moves on to anyone, as after people who never comment. Both jumps reach everyone alike,
    so they only scale the scores: it is enough to add up what comments pass on, starting
    from 1 for each person, and to divide by the forum's total at the end.

    Scores only grow from step to step. Steps run among people who comment themselves, as
    nobody else passes anything on, until none grows by more than ``precision`` of itself.
    ``store`` writes a table and returns a reader of it; ``between`` is read several times.
    """
    def one(person: str, written, received):
        return F.struct(F.col(person).alias("author"), received.alias("received"), written.alias("written"))

    none, n = F.lit(0).cast("long"), F.col("comments")
    people = store(between.select("app_id", F.explode(F.array(one("writer", n, none), one("poster", none, n))).alias("p"))
                   .groupBy("app_id", "p.author")
                   .agg(F.sum("p.received").alias("comments_received"), F.sum("p.written").alias("comments_written")),
                   "forum_people")
    writers = people.where("comments_written > 0")
    passed_on = F.lit(follow) * F.col("comments") / F.col("comments_written")
    links = store(between.join(writers.withColumnRenamed("author", "writer"), ["app_id", "writer"])
                  .select("app_id", "writer", "poster", passed_on.alias("weight")), "forum_links")
    among_writers = links.join(writers.select("app_id", F.col("author").alias("poster")), ["app_id", "poster"], "left_semi")

    def step(scores: DataFrame, links: DataFrame, people: DataFrame) -> DataFrame:
        received = (links.join(scores.withColumnRenamed("author", "writer"), ["app_id", "writer"])
                    .select("app_id", F.col("poster").alias("author"), (F.col("weight") * F.col("score")).alias("score")))
        return (people.select("app_id", "author", F.lit(1.0).alias("score")).unionByName(received)
                .groupBy("app_id", "author").agg(F.sum("score").alias("score")))

    among_writers = store(among_writers, "forum_writer_links")
    scores, growth = writers.select("app_id", "author", F.lit(1.0).alias("score")), 1.0
    while growth > precision:
        later = scores
        for _ in range(STEPS_PER_JOB):
            later = step(later, among_writers, writers)
        both = store(later.join(scores.withColumnRenamed("score", "before"), ["app_id", "author"]), "forum_scores")
        growth = both.agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
        scores = both.drop("before")

    final = store(step(scores, links, people), "forum_scores")
    totals = final.groupBy("app_id").agg(F.sum("score").alias("total"))
    return (people.join(final, ["app_id", "author"]).join(totals, "app_id")
            .select("app_id", "author", "comments_received", "comments_written",
                    (F.col("score") / F.col("total")).alias("score")))
