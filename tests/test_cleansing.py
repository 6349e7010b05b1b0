"""Hand-checked cases for the business arithmetic and the cleansing operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.codes import COUNTRY, CRM_GENDER, ERP_GENDER, MARITAL_STATUS
from starmart.functions.dialect import full_name, int_div, int_mean, months_between_boundaries, yyyymmdd_to_date
from starmart.operators.cleanse import decode, keep_latest, normalized_country, repair_sales, strip_prefix
from starmart.operators.versioning import derive_validity
from tests.helpers import same_bag, bag_diff

D = dt.date


def test_int_div_truncates_toward_zero_and_tolerates_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 3)], "a long, b long")
    got = [r[0] for r in df.select(int_div("a", "b")).collect()]
    assert got == [3, -3, -3, None, None]


def test_int_mean_is_truncated_and_null_when_empty(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    assert df.agg(int_mean("v")).first()[0] == 1
    assert df.filter("v is null").agg(int_mean("v")).first()[0] is None


def test_months_count_calendar_boundaries(spark):
    df = spark.createDataFrame([(D(2020, 1, 31), D(2020, 2, 1)), (D(2020, 12, 31), D(2021, 1, 1)), (D(2020, 3, 1), D(2020, 3, 31))], "a date, b date")
    assert [r[0] for r in df.select(months_between_boundaries("a", "b")).collect()] == [1, 1, 0]


def test_yyyymmdd_dates(spark):
    values = [20240229, 20230229, 20230231, 20231301, 2024021, 0, -20240101, None, 20240100, 19991231]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(yyyymmdd_to_date("v")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None, None, None, None, None, D(1999, 12, 31)]


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("Ann", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann Lee", " Lee", "Ann ", " "]


def test_decodes_trim_and_ignore_case(spark):
    df = spark.createDataFrame([(" s ",), ("m",), ("X",), ("",), (None,), ("Male",)], "c string")
    assert [r[0] for r in df.select(decode("c", MARITAL_STATUS)).collect()] == ["Single", "Married", "n/a", "n/a", "n/a", "n/a"]
    assert [r[0] for r in df.select(decode("c", CRM_GENDER)).collect()][-1] == "n/a"
    erp = spark.createDataFrame([("female ",), (" M",), ("Male",), (" ",)], "c string")
    assert [r[0] for r in erp.select(decode("c", ERP_GENDER)).collect()] == ["Female", "Male", "Male", "n/a"]


def test_country_normalisation_keeps_case_and_accents(spark):
    # Made-up country values for the test.
    values = [" de", "us ", "USA", " France ", "Côte d'Ivoire", "   ", None, "germany"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(normalized_country("c", COUNTRY)).collect()]
    assert got == ["Germany", "United States", "United States", "France", "Côte d'Ivoire", "n/a", "n/a", "germany"]


def test_prefix_strip_matches_any_case_once(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU2",), ("CU3",), ("NASNAS4",)], "c string")
    assert [r[0] for r in df.select(strip_prefix("c", "NAS")).collect()] == ["CU1", "CU2", "CU3", "NAS4"]


def test_sales_repair_reads_raw_values(spark):
    rows = [
        (10, 2, 5),      # consistent
        (11, 2, 5),      # wrong amount -> 10; price kept
        (None, 2, -5),   # missing amount -> 10; price from raw amount -> NULL
        (-9, 3, None),   # negative amount, no price -> amount NULL, price -9 div 3 = -3
        (12, 0, None),   # unknown price: amount kept; zero quantity -> price NULL
        (12, 0, 4),      # zero quantity, known price -> amount 0
        (7, None, 3),    # positive amount, unknown quantity -> kept
    ]
    df = spark.createDataFrame(rows, "s long, q long, p long")
    got = [tuple(r) for r in repair_sales(df, "s", "q", "p").collect()]
    assert got == [(10, 2, 5), (10, 2, 5), (10, 2, None), (None, 3, -3), (12, 0, None), (0, 0, 4), (7, None, 3)]


def test_keep_latest_matches_a_ranked_window(spark):
    rows = [
        (1, "a", D(2020, 1, 1)),
        (1, "b", D(2021, 1, 1)),
        (1, "c", None),
        (2, "z", D(2020, 5, 5)),
        (2, "y", D(2020, 5, 5)),
        (3, None, None),
        (None, "q", D(2030, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, v string, d date")
    got = keep_latest(df, ["k"], "d").collect()
    window = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), F.col("v").asc_nulls_first())
    want = df.filter("k is not null").withColumn("r", F.row_number().over(window)).filter("r = 1").drop("r").collect()
    assert same_bag(got, want), bag_diff(got, want)
    assert sorted(tuple(r) for r in got if r.k is not None) == [(1, "b", D(2021, 1, 1)), (2, "y", D(2020, 5, 5)), (3, None, None)]


def test_validity_matches_lead_with_ties_and_copies(spark):
    rows = [
        ("K1", D(2020, 1, 1), 1, "x"),
        ("K1", D(2021, 1, 1), 2, "x"),
        ("K1", D(2021, 1, 1), 3, "x"),   # same start as the row before
        ("K1", D(2022, 6, 1), 4, "x"),
        ("K1", D(2022, 6, 1), 4, "x"),   # sent twice
        ("K2", D(2019, 1, 1), 5, None),
        ("K2", D(2019, 1, 1), 5, None),  # sent twice, only version
        ("K3", D(2018, 3, 3), None, "y"),
    ]
    df = spark.createDataFrame(rows, "key string, start date, id long, name string")
    got = derive_validity(df, "key", "start", "end").collect()
    window = Window.partitionBy("key").orderBy("start", F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first())
    want = df.withColumn("end", F.date_sub(F.lead("start").over(window), 1)).collect()
    assert same_bag(got, want), bag_diff(got, want)
    ends = sorted(((r.id, r.end) for r in got if r.key == "K1"), key=lambda e: (e[0], e[1] is None, e[1] or D.min))
    assert ends == [(1, D(2020, 12, 31)), (2, D(2020, 12, 31)), (3, D(2022, 5, 31)), (4, D(2022, 5, 31)), (4, None)]
