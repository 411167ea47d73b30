"""Phases of even pace against all divisions, and figures from stored sketches against the laps themselves."""
import random
from itertools import combinations

import numpy as np

from helpers import data_dir
from paddock.plans import pace

LAPS = "race_id LONG, driver_id LONG, lap INT, position INT, milliseconds INT"


def total(times, starts):
    parts = np.split(np.log(times), starts[1:])
    return sum(((p - p.mean()) ** 2).sum() + pace.PHASE_COST for p in parts)


def test_phases_are_the_best_division():
    rng = random.Random(2)
    for n in range(1, 10):
        times = np.array([rng.choice([90_000, 91_000, 130_000, 200_000]) + rng.randint(0, 500) for _ in range(n)], float)
        best = min(total(times, [0, *cuts]) for k in range(n) for cuts in combinations(range(1, n), k))
        assert abs(total(times, pace.phase_starts(times)) - best) < 1e-6


def test_safety_car_laps_form_a_phase(spark):
    """A made-up race: one slow stop stays within its phase, four laps behind the safety car do not."""
    time = lambda lap: 140_000 if 20 < lap <= 24 else 108_000 if lap == 10 else 90_000 + lap
    rows = [(1, 1, lap, 1, time(lap)) for lap in range(1, 41) if lap != 30] * 2 + [(1, 1, 5, 1, 999_999), (1, 1, None, 1, 1), (1, 2, 1, 1, 0)]
    found = [tuple(r) for r in pace.pace_phases(spark.createDataFrame(rows, LAPS)).orderBy("first_lap").collect()]
    assert [r[:5] for r in found] == [(1, 1, 1, 20, 20), (1, 1, 21, 24, 4), (1, 1, 25, 40, 15)]
    assert found[1][5] == 140_000


def test_figures_from_stored_sketches(spark):
    root = data_dir("sf0.001")
    laps = spark.read.parquet(f"{root}/lap_times.parquet").toPandas().dropna(subset=["raceId", "milliseconds"])
    laps = laps[laps.file_date == laps.groupby("raceId").file_date.transform("max")]
    laps = laps.drop_duplicates(["raceId", "driverId", "lap", "milliseconds"])
    races = spark.read.parquet(f"{root}/races.parquet").toPandas()
    races = races[races.file_date == races.file_date.max()]
    found = {(r.kind, r.id): r for r in pace.run_lap_sketches(spark, root).collect()}
    expected = {}
    for kind, column in (("season", "year"), ("circuit", "circuitId")):
        listed = races[["raceId", column]].dropna().drop_duplicates()
        expected |= {(kind, int(k)): g for k, g in laps.merge(listed, on="raceId").groupby(column)}
    assert found.keys() == expected.keys()
    for key, group in expected.items():
        r, times, drivers = found[key], np.sort(group.milliseconds), group.driverId.nunique()
        assert (r.races, r.laps_counted) == (group.raceId.nunique(), len(group))
        assert abs(r.drivers - drivers) <= max(1, 0.05 * drivers)
        for value, q in ((r.median_ms, 0.5), (r.p90_ms, 0.9)):
            assert np.searchsorted(times, value) <= (q + 0.01) * len(times)
            assert np.searchsorted(times, value, "right") >= (q - 0.01) * len(times)


def test_a_race_sent_again_replaces_only_its_summary(spark, scratch):
    laps = [(race, driver, lap, 1, 90_000) for race in (1, 2) for driver in (1, 2, 3) for lap in (1, 2)]
    pace.store_lap_sketches(spark.createDataFrame(laps, LAPS), "race_summaries", f"{scratch}/race_summaries")
    pace.store_lap_sketches(spark.createDataFrame([(2, 1, 1, 1, 80_000)], LAPS), "race_summaries", f"{scratch}/race_summaries")
    assert {(r.race_id, r.laps) for r in spark.table("race_summaries").collect()} == {(1, 6), (2, 1)}


def test_summaries_of_many_races_share_files(spark, scratch):
    table, path = "many_race_summaries", f"{scratch}/many_race_summaries"
    pace.store_lap_sketches(spark.createDataFrame([(race, 1, 1, 1, 90_000) for race in range(2000)], LAPS), table, path)
    assert spark.table(table).select("race_id").distinct().count() == 2000
    assert len(spark.table(table).inputFiles()) <= 256
