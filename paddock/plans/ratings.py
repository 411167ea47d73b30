"""Separating the driver from the car: one rating for every driver and every team.

Two cars that finished the same race are a comparison.  The chance that the first beats
the second is taken to depend on the sum of its driver's and its team's numbers, less the
other's; the numbers are those that fit all races best, held near 0 by half their squares.
As drivers change teams over the years, this tells apart what each of them contributes.

The sum to minimise is strictly convex.  Its slopes are added up on the executors, a race
at a time; the driver only steps through the numbers themselves, 8 bytes for each driver
and team, by a quasi-Newton method (L-BFGS) scaled by the curvature.  Since the squares
give every direction a curvature of at least 1, no number is further from the solution
than the length of the remaining slope, which is therefore the test for the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import with_positions
from paddock.plans import state
from paddock.session import ensure_checkpoint_dir
from paddock.sources.layouts import FeedTables

ERROR = 0.005  # of a number; half of the 1% allowed for its exponential
REMEMBERED_STEPS = 30

Slopes = tuple[float, np.ndarray, np.ndarray]  # value, slope and curvature of the sum to minimise


def race_slopes(numbers: np.ndarray, drivers: np.ndarray, teams: np.ndarray, positions: np.ndarray) -> Slopes:
    """What the comparisons of one race add: their value, and slope and curvature of each entry."""
    total = numbers[drivers] + numbers[teams]
    won = (positions[:, None] < positions) & (drivers[:, None] != drivers)
    lead = total[:, None] - total
    surprise = np.where(won, np.exp(-np.logaddexp(0, lead)), 0)
    curve = surprise * (1 - surprise)
    return (np.logaddexp(0, -lead)[won].sum(), surprise.sum(0) - surprise.sum(1), curve.sum(0) + curve.sum(1))


def total_slopes(races: DataFrame, numbers: np.ndarray) -> Slopes:
    """The sum over all ``races(drivers, teams, positions)`` and the squares, with its slopes."""
    sent = races.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, slope, curve = 0.0, np.zeros(len(sent.value)), np.zeros(len(sent.value))
        for batch in batches:
            for race in zip(*batch.columns):
                drivers, teams, positions = (x.values.to_numpy() for x in race)
                more, slopes, curves = race_slopes(sent.value, drivers, teams, positions)
                value += more
                for places in (drivers, teams):
                    np.add.at(slope, places, slopes)
                    np.add.at(curve, places, curves)
        at = np.flatnonzero(curve)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, at)), pa.array(np.append(value, slope[at])),
                                          pa.array(np.append(0, curve[at]))], names=["at", "slope", "curve"])

    summed = races.mapInArrow(run, "at long, slope double, curve double").groupBy("at").agg(F.sum("slope"), F.sum("curve"))
    at, slopes, curves = summed.toPandas().to_numpy().T
    sent.unpersist()
    known = at >= 0
    slope, curve = numbers.copy(), np.ones(len(numbers))
    slope[at[known].astype(int)] += slopes[known]
    curve[at[known].astype(int)] += curves[known]
    return slopes[~known].sum() + numbers @ numbers / 2, slope, curve


def minimise(evaluate: Callable[[np.ndarray], Slopes], size: int, error: float = ERROR) -> np.ndarray:
    """The numbers at which ``evaluate`` is least, each within ``error``; its curvature must be 1 or more."""
    numbers, steps = np.zeros(size), []
    value, slope, curve = evaluate(numbers)
    while np.linalg.norm(slope) > error:
        way, shares = slope.copy(), []
        for step, change in reversed(steps):
            shares.append(step @ way / (step @ change))
            way -= shares[-1] * change
        way /= curve
        for (step, change), share in zip(steps, reversed(shares)):
            way += step * (share - change @ way / (step @ change))
        length = 1.0
        while True:
            new = numbers - length * way
            new_value, new_slope, new_curve = evaluate(new)
            # Near the end the values differ by less than they are exact; there the slope decides.
            if new_value <= value - 1e-4 * length * (way @ slope) or np.linalg.norm(new_slope) < np.linalg.norm(slope) / 2 or length < 1e-6:
                break
            length /= 2
        steps = [*steps, (new - numbers, new_slope - slope)][-REMEMBERED_STEPS:]
        numbers, value, slope, curve = new, new_value, new_slope, new_curve
    return numbers


def strengths(results: DataFrame) -> DataFrame:
    """Processed results -> ``(kind, id, strength)`` of every driver and team; 1 is average, more is stronger.

    Rows without a race, team, driver or position are left out, repeated ones count once.
    """
    ensure_checkpoint_dir(results.sparkSession)
    entries = results.select("race_id", "constructor_id", "driver_id", "position").dropna().distinct()
    rated = (entries.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"))
             .unionByName(entries.select(F.lit("team").alias("kind"), F.col("constructor_id").alias("id"))).distinct())
    rated = with_positions(rated, ["kind", "id"]).checkpoint()
    place = {kind: rated.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("position").alias(kind))
             for kind, key in (("driver", "driver_id"), ("team", "constructor_id"))}
    entry = F.collect_list(F.struct("driver", "team", "position"))
    races = entries.join(place["driver"], "driver_id").join(place["team"], "constructor_id").groupBy("race_id").agg(entry.alias("e"))
    races = races.select("e.driver", "e.team", F.col("e.position").cast("array<long>").alias("position")).checkpoint()
    numbers = minimise(lambda x: total_slopes(races, x), rated.count())
    found = pd.DataFrame({"position": np.arange(len(numbers)), "strength": np.exp(numbers)})
    found = results.sparkSession.createDataFrame(found, "position LONG, strength DOUBLE")
    return rated.join(found, "position").select("kind", "id", "strength")


def run_driver_and_team_strength(spark: SparkSession, root: str) -> DataFrame:
    return strengths(state.processed(FeedTables(spark, root), "results"))
