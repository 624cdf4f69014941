"""Phases of steady opinion in each product's history."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.functions.text import percent
from voxlake.operators.reviews import utc_date

# Costs that differ by less are equal.
TIE = 1e-6


def score_phases(versions: DataFrame) -> DataFrame:
    """Each product's days with reviews, cut into the phases that describe its
    recommendations best: first and last day, reviews, recommending ones and their share.

    A phase costs the negative log-likelihood of its verdicts under one constant share,
    and each further phase twice the logarithm of the product's reviews. The division
    with the least total wins; of equal ones that with fewer phases, then that with the
    earlier start where they first differ.

    Reviews are added up by day first, so a task gets a row per calendar day of a
    product, however many reviews it has.
    """
    daily = versions.groupBy("app_id", F.unix_date(utc_date("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("recommended").alias("recommended"))
    phases = daily.groupBy("app_id").applyInArrow(
        _phases_of_product, "app_id string, first_day int, last_day int, reviews long, recommended long")
    return phases.select("app_id", F.date_from_unix_date("first_day").alias("first_day"),
                         F.date_from_unix_date("last_day").alias("last_day"), "reviews", "recommended",
                         percent("recommended", "reviews").alias("recommend_percent"))


def _phases_of_product(table: pa.Table) -> pa.Table:
    table = table.sort_by("day")
    day, reviews, recommended = (table[c].to_numpy() for c in ("day", "reviews", "recommended"))
    starts = np.array(best_division(reviews, recommended))
    ends = np.append(starts[1:], len(day))
    return pa.table({
        "app_id": table["app_id"].take(pa.array(starts)), "first_day": pa.array(day[starts]),
        "last_day": pa.array(day[ends - 1]), "reviews": np.add.reduceat(reviews, starts),
        "recommended": np.add.reduceat(recommended, starts)})


def best_division(reviews: np.ndarray, recommended: np.ndarray) -> list[int]:
    """Where each phase starts. Goes from day to day and keeps the best division of
    the days so far."""
    n, k = (np.append(0, np.cumsum(c)).astype(float) for c in (reviews, recommended))
    penalty = 2 * np.log(n[-1])
    total = np.zeros(len(n))
    divisions: list[list[int]] = [[]]
    for end in range(1, len(n)):
        size, positive = n[end] - n[:end], k[end] - k[:end]
        costs = total[:end] + _cost(size, positive) + np.where(np.arange(end) > 0, penalty, 0)
        tied = np.flatnonzero(costs <= costs.min() + TIE)
        best = min(tied.tolist(), key=lambda start: (len(divisions[start]), [*divisions[start], start]))
        total[end] = costs[best]
        divisions.append([*divisions[best], best])
    return divisions[-1]


def _cost(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return -sum(x * np.log(np.where(x > 0, x, n) / n) for x in (k, n - k))
