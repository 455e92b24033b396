"""Column functions: names, dates, employee-number arithmetic, text clean-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffgrid.functions.codes import increment_code
from staffgrid.functions.dates import parse_iso_date, parse_request_date
from staffgrid.functions.names import full_name, strict_full_name


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_increment_code_examples(spark):
    codes = ["0099", "999", "EMP007", "A9B9", "ABC", "2024-001", None, "", "x0", "12345678901234567890123456789"]
    got = one_column(spark, codes, lambda c: increment_code(c, 1))
    assert got == ["0100", "1000", "EMP008", "A10B9", "ABC1", "2025-001", None, "1", "x1",
                   "12345678901234567890123456790"]


def test_increment_code_long_runs_carry(spark):
    codes = ["9" * 25, "0" * 20 + "9" * 18, "A" + "9" * 30 + "B"]
    got = one_column(spark, codes, lambda c: increment_code(c, 1))
    assert got == ["1" + "0" * 25, "0" * 19 + "1" + "0" * 18, "A1" + "0" * 30 + "B"]
    assert one_column(spark, ["0100"], lambda c: increment_code(c, 98)) == ["0198"]


def test_increment_code_matches_python(spark):
    import random
    import re
    rnd = random.Random(7)
    codes = ["".join(rnd.choice("09AZ-") for _ in range(rnd.randint(1, 24))) for _ in range(300)]
    steps = [rnd.randint(0, 98) for _ in codes]
    df = spark.createDataFrame(list(zip(codes, steps)), "c string, k int")
    got = [r[0] for r in df.select(increment_code(F.col("c"), F.col("k"))).collect()]

    def expected(c, k):
        m = re.search(r"[0-9]+", c)
        if not m:
            return c + str(k)
        run = m.group(0)
        new = str(int(run) + k).rjust(len(run), "0")
        return c[:m.start()] + new + c[m.end():]

    assert got == [expected(c, k) for c, k in zip(codes, steps)]


def test_names(spark):
    df = spark.createDataFrame([("Asha", None, "Rao"), ("asha", "", "rao"), (None, "K", "Rao"), ("ß", "é", "x")],
                               "fname string, mname string, lname string")
    rows = df.select(full_name().alias("a"), strict_full_name().alias("b")).collect()
    assert [r.a for r in rows] == ["ASHA  RAO", "ASHA  RAO", None, "SS É X"]
    assert [r.b for r in rows] == [None, "ASHA  RAO", None, "SS É X"]


def test_dates(spark):
    values = ["2024-02-29", "2024-06-31", "", "2024/02/29", "2024-2-29", " 2024-02-29", "2024-02-29\n", None]
    iso = one_column(spark, values, parse_iso_date)
    req = one_column(spark, values, parse_request_date)
    d = dt.date(2024, 2, 29)
    assert iso == [d, None, None, None, None, None, None, None]
    assert req == [d, None, None, d, None, None, None, None]


def test_wall_time_ignores_session_time_zone(spark):
    from staffgrid.functions.dates import wall_time
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = spark.range(1).select(wall_time(dt.datetime(2026, 1, 1, 0, 0, 0)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2026, 1, 1, 0, 0, 0)
