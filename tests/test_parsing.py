from datetime import date, datetime

import pytest

from candlewick.sources.bars import parse_minute_bars

RECEIVED = datetime(2024, 1, 2, 16, 0)


def parse(spark, lines):
    rows = [(f, d, o, "1", "1", "1", v, RECEIVED) for f, d, o, v in lines]
    raw = spark.createDataFrame(
        rows, "file_name string, date string, open string, high string, low string, close string, volume string, received_at timestamp_ntz"
    )
    return parse_minute_bars(raw).collect()


@pytest.mark.parametrize(
    "file_name, symbol",
    [
        ("M&M_minute.csv", "M&M"),
        ("BAJAJ-AUTO_minute.csv", "BAJAJ-AUTO"),
        ("NIFTY 50_minute.csv", "NIFTY 50"),
        ("A+B_minute.csv", "A+B"),
        ("abc_minute.csv", "abc"),
        ("X_minute.csv_minute.csv", "X_minute.csv"),
    ],
)
def test_symbol_is_the_whole_name(spark, file_name, symbol):
    (row,) = parse(spark, [(file_name, "2024-01-02 09:15:00", "1", "1")])
    assert row.symbol == symbol


@pytest.mark.parametrize("file_name", ["notes.csv", "sector_map_00.csv", "_minute.csv", "X_MINUTE.csv", "X_minute.csv.tmp", "X_minute.txt"])
def test_other_files_are_ignored(spark, file_name):
    assert parse(spark, [(file_name, "2024-01-02 09:15:00", "1", "1")]) == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02 09:15:00", datetime(2024, 1, 2, 9, 15)),
        ("2024-01-02T09:15:00", datetime(2024, 1, 2, 9, 15)),
        ("2024-01-02 09:15:00.250", datetime(2024, 1, 2, 9, 15, 0, 250000)),
        ("2024-01-02 03:00:00+05:30", datetime(2024, 1, 2, 3, 0)),
        ("2024-01-02 23:30:00-05:00", datetime(2024, 1, 2, 23, 30)),
        ("garbage", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2021-02-30 09:15:00", None),
        ("31/12/2020 09:15", None),
        ("09:15:00", None),
        ("2024-01-02", None),
        ("2024-01-02 9:15", None),
    ],
)
def test_bar_time(spark, text, expected):
    (row,) = parse(spark, [("A_minute.csv", text, "1", "1")])
    assert row.datetime == expected
    assert row.date == (expected.date() if expected else None)


def test_offset_keeps_the_wall_clock_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            (row,) = parse(spark, [("A_minute.csv", "2024-01-02 03:00:00+05:30", "1", "1")])
            assert row.date == date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("101.25", 101.25),
        ("1200.0", 1200.0),
        ("16777217", 16777217.0),
        ("9007199254740992", 9007199254740992.0),
        (" 2.5 ", 2.5),
        ("1e3", 1000.0),
        ("abc", None),
        ("NaN", None),
        ("nan", None),
        ("Infinity", None),
        ("-", None),
        ("#N/A", None),
        ("null", None),
        ("1O2.5", None),
        ("1,234.50", None),
        ("1.5d", None),
        ("", None),
        (None, None),
    ],
)
def test_decimal_text(spark, text, expected):
    (row,) = parse(spark, [("A_minute.csv", "2024-01-02 09:15:00", text, text)])
    assert row.open == expected
    assert row.volume == expected


def test_long_error_text_in_volume_is_null(spark):
    # made up for the test: a feed error message where a number belongs
    junk = "upstream feed error: session reset; retry pending " * 8
    (row,) = parse(spark, [("A_minute.csv", "2024-01-02 09:15:00", "1", junk)])
    assert row.volume is None


def test_repeats_and_bad_times_are_kept(spark):
    lines = [("A_minute.csv", "2024-01-02 09:15:00", "1", "1")] * 3 + [("A_minute.csv", "garbage", "1", "1")]
    assert len(parse(spark, lines)) == 4
