"""Reading bar CSV files by header name, and constituent CSVs."""

import os

from pyspark.sql import functions as F

from candlewick.operators import instruments
from candlewick.sources.bars import read_bar_folder


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_columns_are_taken_by_name(spark, scratch):
    files = [
        ("M&M_minute.csv", "date,open,high,low,close,volume\n2024-01-02 09:15:00,10,12,9,11,100\n"),
        ("NIFTY 50_minute.csv", "open,close,high,low,date,volume,oi\n10,11,12,9,2024-01-02 09:15:00,100,5\n"),
        ("A+B_minute.csv", "date,open,high,low,close\n2024-01-02 09:15:00,10,12,9,11\n"),
        ("EMPTY_minute.csv", "date,open,high,low,close,volume\n"),
        ("BLANK_minute.csv", ""),
        ("_minute.csv", "date,open,high,low,close,volume\n2024-01-02 09:15:00,10,12,9,11,100\n"),
    ]
    for name, text in files:
        write(scratch, name, text)
    bars = {r.symbol: r for r in read_bar_folder(spark, scratch).collect()}
    assert set(bars) == {"M&M", "NIFTY 50", "A+B"}
    for sym in ("M&M", "NIFTY 50", "A+B"):
        b = bars[sym]
        assert (b.open, b.high, b.low, b.close) == (10.0, 12.0, 9.0, 11.0), sym
    assert bars["A+B"].volume is None and bars["NIFTY 50"].volume == 100.0


def test_constituent_csv(spark, scratch):
    # made up for the test: a constituent list in the published header layout
    path = write(
        scratch,
        "list.csv",
        "Company Name,Industry,Symbol,Series,ISIN Code\nAlpha Ltd,Banks,ALPHA,EQ,XZ0000000001\nBeta  Ltd,Power,beta ,BE,XZ0000000002\n",
    )
    rows = instruments.read_constituent_csv(spark, path, list_date="2024-01-01").orderBy("row_no").collect()
    assert [r.symbol for r in rows] == ["ALPHA", "beta "]
    assert rows[1].company_name == "Beta  Ltd" and str(rows[0].list_date) == "2024-01-01"
    snap = instruments.constituent_snapshot(instruments.read_constituent_csv(spark, path, list_date="2024-01-01"))
    assert snap.columns == ["row_no", "company_name", "industry", "symbol", "series", "isin_code"]


def test_snapshot_requires_columns(spark):
    import pytest

    df = spark.createDataFrame([(1, "x")], "row_no long, symbol string").withColumn("list_date", F.current_date())
    with pytest.raises(ValueError):
        instruments.constituent_snapshot(df)


def test_read_a_bar_folder(spark, scratch):
    write(scratch, "M&M_minute.csv", "date,open,high,low,close,volume\n2024-01-02 09:15:00,10,12,9,11,100\n2024-01-02 09:16:00,11,12,10,10.5,50\n")
    write(scratch, "X Y_minute.csv", "open,high,low,close,volume,date\n1,2,0.5,1.5,7,2024-01-03T09:15:00+05:30\n")
    write(scratch, "notes.csv", "text\nnot a bar file\n")
    os.makedirs(os.path.join(scratch, "archive"))
    write(os.path.join(scratch, "archive"), "OLD_minute.csv", "date,open,high,low,close,volume\n2020-01-02 09:15:00,1,1,1,1,1\n")
    bars = read_bar_folder(spark, scratch).orderBy("symbol", "datetime").collect()
    assert [(b.symbol, str(b.date), b.close) for b in bars] == [("M&M", "2024-01-02", 11.0), ("M&M", "2024-01-02", 10.5), ("X Y", "2024-01-03", 1.5)]


def test_lines_of_odd_files_keep_their_columns(spark, scratch):
    # Made up for the test: quoted values, too few and too many values, names in another case, a byte order mark.
    write(scratch, "Q_minute.csv", '\ufeff"date","open","close"\r\n2024-01-02 09:15:00,"1,234.50","1"\r\n2024-01-02 09:16:00,5\r\n')
    write(scratch, "W_minute.csv", "\nDate,open,low,,x,high\n2024-01-02 09:15:00,1,2,3,4,5,6,7\n,,,,,\n")
    write(scratch, "N_minute.csv", "a,b\n1,2\n")
    rows = read_bar_folder(spark, scratch).collect()
    found = sorted(((r.symbol, str(r.datetime), r.open, r.high, r.low, r.close) for r in rows), key=str)
    assert found == [
        ("N", "None", None, None, None, None),
        ("Q", "2024-01-02 09:15:00", None, None, None, 1.0),
        ("Q", "2024-01-02 09:16:00", 5.0, None, None, None),
        ("W", "None", 1.0, 5.0, 2.0, None),
        ("W", "None", None, None, None, None),
    ]


def test_columns_of_a_file_cut_into_splits(spark, scratch):
    body = "".join(f"{i},2024-01-02 09:15:00\n" for i in range(1, 40_001))
    write(scratch, "BIG_minute.csv", "close,date\n" + body)
    write(scratch, "SMALL_minute.csv", "date,close\n2024-01-02 09:15:00,7\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        bars = read_bar_folder(spark, scratch)
        assert bars.rdd.getNumPartitions() > 5
        totals = {r.symbol: (r.n, r.total) for r in bars.groupBy("symbol").agg(F.count("datetime").alias("n"), F.sum("close").alias("total")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert totals == {"BIG": (40_000, 800_020_000.0), "SMALL": (1, 7.0)}
