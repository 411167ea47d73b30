"""Small hand-made feed tables with dated deliveries (all values are made up for tests)."""

from __future__ import annotations

import datetime

from paddock.sources.feeds import FEEDS

DRIVERS = {1: ("A", "Alpha"), 2: ("B", "Bravo"), 3: ("C", "Charlie"), 4: ("D", "Delta"), 5: ("E", "Echo")}
TEAMS = {1: "Red", 2: "Blue"}
RACES = {1: (2020, 1), 2: (2020, 2), 3: (2021, 1), 4: (2021, 2)}

# race, driver, team, position, points
RESULTS = [
    (1, 1, 1, 1, 25.0), (1, 2, 2, 2, 18.0), (1, 3, 2, 10, 1.0), (1, 4, 1, 11, 0.0),
    (2, 3, 1, 1, 25.0), (2, 2, 2, 2, 18.0), (2, 5, 2, 3, 15.0), (2, 1, 1, None, 0.0),
    (3, 1, 1, 1, 25.0), (3, 2, 2, 2, 18.0),
    (4, 2, 2, 1, 12.5), (4, 1, 1, None, 0.0),
]


def dimension_rows(file_date):
    circuits = [(cid, f"c{cid}", f"Circuit {cid}", f"Town {cid}", "Land", 1.0 * cid, 2.0 * cid, 100, "u", file_date)
                for cid in (1, 2)]
    races = [(rid, y, rnd, 1 + rid % 2, f"Race {rid}", datetime.date(y, 3, rnd), "14:00:00", "u", file_date)
             for rid, (y, rnd) in RACES.items()]
    teams = [(tid, name.lower(), name, "X", "u", file_date) for tid, name in TEAMS.items()]
    drivers = [(did, f"d{did}", did, f"D{did:02d}", (first, last), datetime.date(1990, 1, did), f"N{first}", "u",
                file_date) for did, (first, last) in DRIVERS.items()]
    return {"circuits": circuits, "races": races, "constructors": teams, "drivers": drivers}


def result_rows(races, file_date, only=None):
    out = []
    for i, (race, driver, team, pos, pts) in enumerate(RESULTS):
        if race in races and (only is None or (race, driver) in only):
            out.append((100 * race + i, race, driver, team, driver, 1, pos, str(pos) if pos else "R",
                        pos or 20, pts, 50, None, None, 10, 1, "1:30.000", "200.1", 1, file_date))
    return out


def lap_rows(races, file_date):
    return [(race, driver, lap, driver, f"1:3{lap}.000", 90000 + 1000 * lap + driver, file_date)
            for race in races for driver in (1, 2) for lap in (1, 2, 3)]


def pit_rows(races, file_date):
    return [(race, driver, 1, 2, "14:30:00", "22.5", 22500 + driver, file_date) for race in races for driver in (1, 2)]


def quali_rows(races, file_date):
    return [(10 * race + driver, race, driver, 1, driver, driver, "1:20.000", "\\N", "\\N", file_date)
            for race in races for driver in (1, 2)]


def write_feeds(spark, root: str, deliveries: list[tuple[str, list[int], set | None]]) -> str:
    """Write feed tables where each delivery (date, races, optional (race, driver) subset)
    carries full dimension snapshots and the fact rows of its races."""
    rows = {name: [] for name in FEEDS}
    for file_date, races, only in deliveries:
        for name, dim in dimension_rows(file_date).items():
            rows[name] += dim
        rows["results"] += result_rows(races, file_date, only)
        rows["lap_times"] += lap_rows(races, file_date)
        rows["pit_stops"] += pit_rows(races, file_date)
        rows["qualifying"] += quali_rows(races, file_date)
    for name, feed in FEEDS.items():
        df = spark.createDataFrame(rows[name], f"{feed.schema}, file_date STRING")
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
