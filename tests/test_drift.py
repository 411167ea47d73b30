"""JSON feeds that change their fields (all values are made up for the test)."""

from pathlib import Path

from paddock.plans import pipeline
from paddock.sources.drift import load_drifting

LINES = {
    "2021-01-01": ['{"resultId":1,"raceId":1,"driverId":7,"number":44,"points":12.5,"positionText":"1"}',
                   '{"resultId":2,"raceId":2,"driverId":7,"number":null}', ""],
    "2021-01-08": ['{"resultId":3,"raceId":2,"driverId":7,"number":"44","points":"1e1","positionText":2,"tyre":{"kind":"soft"}}',
                   '{"resultId":4,"raceId":2,"driverId":8,"number":"none","tyre":[1,2],"sprint":true,"gap":null}', "not json"],
}


def test_load_goes_on_and_keeps_every_value(spark, scratch):
    root, layers = f"{scratch}/drifting", pipeline.new_layers(spark, "drifting")
    for date, lines in LINES.items():
        Path(root, date).mkdir(parents=True)
        Path(root, date, "results.json").write_text("\n".join(lines))
    pipeline.create_layers(spark, layers)
    report = load_drifting(spark, root, "results", layers.processed("delivered"), layers.processed("results"))
    assert {tuple(r) for r in report.collect()} == {
        ("2021-01-08", "number", "text", True, 2), ("2021-01-08", "points", "text", True, 1),
        ("2021-01-08", "positionText", "number", True, 1), ("2021-01-08", "tyre", "object", False, 1),
        ("2021-01-08", "tyre", "array", False, 1), ("2021-01-08", "sprint", "boolean", False, 1),
        ("2021-01-08", "_line", "text", False, 1)}
    loaded = {r.result_id: r for r in spark.table(layers.processed("results")).collect()}
    assert {k: (r.race_id, r.number, r.points, r.position_text) for k, r in loaded.items()} == {
        1: (1, 44, 12.5, "1"), 3: (2, 44, 10.0, "2"), 4: (2, None, None, None), None: (None, None, None, None)}
    kept = {k: {d.field: d.value for d in r.drift} for k, r in loaded.items()}
    assert kept == {1: {}, 3: {"number": '"44"', "points": '"1e1"', "positionText": "2", "tyre": '{"kind":"soft"}'},
                    4: {"number": '"none"', "tyre": "[1,2]", "sprint": "true"}, None: {"_line": '"not json"'}}
