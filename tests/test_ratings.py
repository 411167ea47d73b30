"""Ratings of drivers and teams against Newton's method on all comparisons at once."""
import random

import numpy as np

from paddock.plans.ratings import strengths

SCHEMA = "race_id LONG, constructor_id LONG, driver_id LONG, position INT"


def exact(rows):
    """The solution by full Newton steps over a dense matrix."""
    rows = sorted({r for r in rows if None not in r})
    names = sorted({("driver", d) for _, _, d, _ in rows} | {("team", c) for _, c, _, _ in rows})
    pairs = []
    for race, team, driver, position in rows:
        for race2, team2, driver2, position2 in rows:
            if race == race2 and driver != driver2 and position < position2:
                x = np.zeros(len(names))
                for name, sign in ((("driver", driver), 1), (("team", team), 1), (("driver", driver2), -1), (("team", team2), -1)):
                    x[names.index(name)] += sign
                pairs.append(x)
    pairs, numbers = np.array(pairs).reshape(-1, len(names)), np.zeros(len(names))
    for _ in range(50):
        surprise = 1 / (1 + np.exp(pairs @ numbers))
        slope = numbers - pairs.T @ surprise
        numbers -= np.linalg.solve(np.eye(len(names)) + (pairs.T * (surprise * (1 - surprise))) @ pairs, slope)
    return dict(zip(names, np.exp(numbers)))


def test_strengths_are_within_one_percent(spark):
    """Made-up races with shared and missing places, a driver in two cars and one who is always alone."""
    rng = random.Random(5)
    rows = [(race, rng.randrange(4), driver, rng.randint(1, 9) if driver > 2 else driver + 1)
            for race in range(40) for driver in rng.sample(range(12), 8)]
    rows += [*rows[:20], (1, 2, 3, 1), (99, 7, 70, 1), (None, 1, 1, 1), (5, None, 1, 1), (5, 1, None, 2), (5, 1, 1, None)]
    found = {(r.kind, r.id): r.strength for r in strengths(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = exact(rows)
    assert found.keys() == expected.keys()
    assert all(abs(found[k] / expected[k] - 1) < 0.01 for k in found)
    assert found["driver", 70] == found["team", 7] == 1


def test_no_results(spark):
    assert strengths(spark.createDataFrame([], SCHEMA)).collect() == []
