"""Column expressions: rounding, time parsing, names."""

import datetime

from pyspark.sql import functions as F

from paddock.functions import full_name, is_clock_time, lap_time_ms, mean_half_up, race_start


def test_mean_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(57, 8), (251, 200), (20, 2), (11, 2), (46, 6)], "s bigint, n bigint")
    got = [r[0] for r in df.select(mean_half_up("s", "n")).collect()]
    # 7.125 -> 7.13, 1.255 -> 1.26, 10.0, 5.5, 7.666.. -> 7.67
    assert got == [7.13, 1.26, 10.0, 5.5, 7.67]


def test_lap_time_reads_minutes_seconds_millis(spark):
    df = spark.createDataFrame([("1:23.456",), ("0:59.999",), ("12:00.001",), ("\\N",), ("",), ("DNF",),
                                ("1:60.000",), ("1:23.45",), (None,)], "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [83456, 59999, 720001, None, None, None, None, None, None]


def test_race_start_is_utc_and_null_when_unreadable(spark):
    df = spark.createDataFrame(
        [(datetime.date(2021, 3, 28), "15:00:00"), (datetime.date(2021, 3, 28), "TBC"),
         (datetime.date(2021, 3, 28), "25:70:00"), (datetime.date(2021, 3, 28), "14h10"),
         (datetime.date(2021, 3, 28), "\\N"), (None, "15:00:00"), (datetime.date(2021, 3, 28), None)],
        "d date, t string")
    got = df.select(F.date_format(race_start("d", "t"), "yyyy-MM-dd HH:mm:ss").alias("x")).collect()
    assert [r.x for r in got] == ["2021-03-28 15:00:00", None, None, None, None, None, None]


def test_race_start_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(datetime.date(2021, 3, 28), "15:00:00")], "d date, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_timestamp(race_start("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epoch == 1616943600


def test_clock_time_is_strict(spark):
    df = spark.createDataFrame([("00:00:00",), ("23:59:59",), ("24:00:00",), ("9:00:00",), (" 09:00:00",)], "t string")
    assert [r[0] for r in df.select(is_clock_time("t")).collect()] == [True, True, False, False, False]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Lima"), ("Ana", None), (None, "Lima")], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["Ana Lima", None, None]
