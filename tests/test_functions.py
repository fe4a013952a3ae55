"""Column helpers on small made-up rows, including awkward ones."""

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from ticksift import functions as X


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_retweet_prefix_ignores_case_and_accents(spark):
    texts = ["RT @a", "rt @a", "Rt @x", "ŔŤ @a", "RT@a", " RT @a", "not RT @a", "", None]
    got = [r[0] for r in one_col(spark, texts).select(X.is_retweet(F.col("v"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def test_status_time_accepts_both_forms_and_nothing_else(spark):
    values = ["Tue Jan 30 03:04:05 +0000 2024", "Xyz Jan 30 03:04:05 +0000 2024",
              "2024-01-30T03:04:05.000Z", "2024-01-30 03:04:05", "garbage", "", None]
    got = [r[0] for r in one_col(spark, values).select(X.status_time(F.col("v"))).collect()]
    t = datetime(2024, 1, 30, 3, 4, 5)
    assert got[:3] == [t, t, t] and got[3:] == [None, None, None, None]


def test_list_text_renders_python_list_form(spark):
    df = spark.createDataFrame([([],), (["A", "B"],), (["it's"],), (None,)], "v array<string>")
    got = [r[0] for r in df.select(X.list_text(F.col("v"))).collect()]
    assert got == ["[]", "['A', 'B']", "['it's']", None]


def test_float_text_is_shortest_single_precision_text(spark):
    values = [0.0004, 0.1468, 2.0, 1e-5, 0.3, 2.2, 0.0, 123456.7, 1.5e-7, 0.00012345, 4.1]
    got = [r[0] for r in one_col(spark, values, "double").select(X.float_text(F.col("v"))).collect()]
    for g, v in zip(got, values):
        assert np.float32(float(g)) == np.float32(v), (g, v)
        assert g == str(np.float32(v)), (g, v)


def test_source_label_and_links(spark):
    df = spark.createDataFrame([('<a href="x" rel="nofollow">Web App</a>', "sn", "9"),
                                (None, None, "9")], "s string, sn string, i string")
    got = df.select(X.source_label(F.col("s")), X.status_url(F.col("sn"), F.col("i")),
                    X.account_url(F.col("sn"))).collect()
    assert tuple(got[0]) == ("Web App", "https://www.twitter.com/sn/status/9",
                             "https://www.twitter.com/sn")
    assert tuple(got[1]) == (None, None, None)


def test_ascii_upper_leaves_other_letters(spark):
    got = one_col(spark, ["bhp", "ß", "é1"]).select(X.ascii_upper(F.col("v"))).collect()
    assert [r[0] for r in got] == ["BHP", "ß", "é1"]


def test_epoch_seconds_floor(spark):
    t = datetime(2024, 1, 31, 0, 0, 0, 999000, tzinfo=timezone.utc)
    df = spark.createDataFrame([(t,)], "t timestamp")
    assert df.select(X.epoch_seconds(F.col("t"))).first()[0] == int(t.timestamp())
