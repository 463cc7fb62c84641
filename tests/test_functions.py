"""Column helpers on hand-made values, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from ticketscope.functions import (
    email_domain,
    hour_boundaries,
    is_staff_email,
    iso_weekday,
    month_start,
    norm,
    space_trim,
    tag_list,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_trim_strips_unicode_spaces_but_not_tabs(spark):
    assert one(spark, space_trim, "  Ann 　") == "Ann"
    assert one(spark, space_trim, "\tAnn ") == "\tAnn"
    assert one(spark, space_trim, " Ann ") == "Ann"
    assert one(spark, space_trim, "") == ""
    assert one(spark, space_trim, None) is None


def test_norm_uses_full_unicode_lower_case(spark):
    assert one(spark, norm, " İlkay ") == "i̇lkay"
    assert one(spark, norm, "MR Bob") == "mr bob"
    assert one(spark, norm, None) is None


def test_hour_boundaries(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1), 1),
        (dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 59), 0),
        (dt.datetime(2024, 3, 31, 0, 30), dt.datetime(2024, 3, 31, 1, 30), 1),
        (dt.datetime(2024, 1, 2, 1, 0), dt.datetime(2024, 1, 1, 23, 0), -2),
        (dt.datetime(2024, 1, 1, 1, 0), None, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(hour_boundaries("a", "b").alias("h"), "want").collect()
    assert [r.h for r in got] == [r.want for r in got]


def test_month_start_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59),)], "t timestamp_ntz")
    r = df.select(month_start("t").alias("m"), iso_weekday("t").alias("w")).first()
    assert r.m == dt.datetime(2024, 2, 1)
    assert r.w == 4


def test_tag_list_keeps_empty_pieces_and_case(spark):
    assert one(spark, tag_list, " kyc , Tax,,") == ["kyc", "Tax", "", ""]
    assert one(spark, tag_list, "") == [""]
    assert one(spark, tag_list, None) is None


def test_staff_email_and_domain(spark):
    def staff(c):
        return is_staff_email(c, ["desk.example"])

    assert one(spark, staff, "a@desk.example") is True
    assert one(spark, staff, "a@notdesk.example") is False
    assert one(spark, staff, "a@desk.example.org") is False
    assert one(spark, email_domain, "a@b@c.example") == "c.example"
    assert one(spark, email_domain, "no-at-sign") is None
