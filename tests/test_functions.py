import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.functions import (
    calendar_columns,
    date_from_key,
    date_key,
    parse_date,
    parse_decimal,
    parse_double,
    parse_integer,
    parse_timestamp,
    surrogate_key,
    utc_date,
    version_key,
)
from starload.operators.calendar import calendar_dimension, date_bounds, date_spine


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


def test_surrogate_key_is_md5_of_decimal_text(spark):
    assert one(spark, surrogate_key, 56, "bigint") == "9f61408e3afb633e50cdf1b20de6f466"
    assert one(spark, surrogate_key, None, "bigint") is None


def test_version_key_matches_plain_row(spark):
    df = spark.createDataFrame(
        [(1, "12.345", "Plain Tin Cup", "Kitchen", "Harbour, Hill and Co")],
        "id bigint, price string, title string, category string, vendor string",
    )
    key = df.select(version_key("id", "price", "title", "category", "vendor").alias("k")).first().k
    assert key == "162cc10d711f32d44b8a485ed6a98fb3"


def test_version_key_price_text_and_escapes(spark):
    df = spark.createDataFrame(
        [
            (1, "79", "a", "b", "v"),
            (1, "79.0", "a", "b", "v"),
            (1, "79", "a:b", "c", None),
            (1, "79", "a", "b:c", None),
            (1, "n/a", "a", "b", "v"),
            (1, None, "a", "b", "v"),
        ],
        "id bigint, price string, title string, category string, vendor string",
    )
    keys = [r.k for r in df.select(version_key("id", "price", "title", "category", "vendor").alias("k")).collect()]
    assert keys[0] == keys[1]  # 79 and 79.0 are the same price
    assert keys[2] is not None and keys[2] != keys[3]  # separators inside values do not collide
    assert keys[4] == keys[5]  # unparseable and missing prices are both written \N


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-02T08:04:45.000Z", dt.datetime(2024, 3, 2, 8, 4, 45)),
        ("2023-10-01 08:04:36", dt.datetime(2023, 10, 1, 8, 4, 36)),
        ("2024-03-02T01:00:00+02:00", dt.datetime(2024, 3, 1, 23, 0, 0)),
        ("not a date", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


def test_date_key_ignores_session_time_zone(spark):
    # An order placed late in the UTC day keeps its UTC date on a host in Tokyo time.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        key = one(spark, lambda c: date_key(utc_date(parse_timestamp(c))), "2020-01-02T23:04:05.000Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert key == 20200102


def test_offset_moves_the_utc_day(spark):
    assert one(spark, lambda c: date_key(utc_date(parse_timestamp(c))), "2024-03-02T01:00:00+02:00") == 20240301


@pytest.mark.parametrize(
    "text, expected",
    [("1980-02-30", None), ("01/08/1955", None), ("", None), ("1980-02-28", dt.date(1980, 2, 28))],
)
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("ten", None), ("100.0", None), ("250", None), ("99.995", None), ("9.125", Decimal("9.13")), ("", None),
     ("0.07", Decimal("0.07"))],
)
def test_discount(spark, text, expected):
    assert one(spark, lambda c: parse_decimal(c, 4, 2), text) == expected


@pytest.mark.parametrize("text, expected", [("x", None), ("", None), ("12", 12), ("12.5", None), (" 3 ", 3)])
def test_quantity(spark, text, expected):
    assert one(spark, parse_integer, text) == expected


@pytest.mark.parametrize("text, expected", [("29.5", Decimal("30")), ("45.416", Decimal("45")), ("n/a", None)])
def test_price_rounds_half_up(spark, text, expected):
    assert one(spark, lambda c: parse_decimal(c, 10, 0), text) == expected


def test_parse_double_rejects_java_suffixes(spark):
    assert one(spark, parse_double, "1.5d") is None
    assert one(spark, parse_double, "Infinity") is None
    assert one(spark, parse_double, "1e3") == 1000.0


def test_calendar_parts(spark):
    row = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date").select(*calendar_columns("d")).first()
    assert (row.date_sk, row.quarter, row.month_name, row.day_of_week, row.day_name_of_week) == (
        20170101, 1, "January", 7, "Sunday"
    )


def test_date_from_key(spark):
    assert one(spark, date_from_key, 20240229, "int") == dt.date(2024, 2, 29)
    assert one(spark, date_from_key, 20230229, "int") is None


def test_date_spine_includes_both_ends(spark):
    days = date_spine(date_bounds(spark, "2016-02-28", "2016-03-01")).collect()
    assert [r.date_ for r in days] == [dt.date(2016, 2, 28), dt.date(2016, 2, 29), dt.date(2016, 3, 1)]


def test_calendar_of_empty_or_undated_facts_is_sentinel(spark):
    empty = spark.createDataFrame([], "date_sk int")
    undated = spark.createDataFrame([(None,)], "date_sk int")
    for facts in (empty, undated):
        rows = calendar_dimension(facts).collect()
        assert [(r.date_sk, r.date_) for r in rows] == [(99990101, dt.date(9999, 1, 1))]


def test_times_without_seconds_and_short_offsets(spark):
    texts = ["2024-03-02T01:00:00+02", "2024-03-02T01:00", "2024-03-02T01:00+02:00", "2024-03-02T01:00Z", "2024-03-02", "2024-03-02T"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.u for r in df.orderBy("i").select(parse_timestamp("t").cast("long").alias("u")).collect()]
    midnight = 1709337600  # 2024-03-02T00:00:00Z
    assert got == [midnight - 3600, midnight + 3600, midnight - 3600, midnight + 3600, midnight, None]


def test_times_in_the_usual_form_are_cast_as_they_are(spark):
    seen = spark.createDataFrame([("2024-03-02T08:04:45.000Z",)], "t string").select(parse_timestamp("t").cast("long").alias("u"))
    assert re.search(r"cast\(t#\d+ as timestamp\)", seen._jdf.queryExecution().analyzed().toString())
    assert seen.first().u == 1709366685
