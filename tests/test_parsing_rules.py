"""Rules at the edges of parsing and merging, on small rows made for the tests."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import values
from lodgeflow.operators import reports
from lodgeflow.sources import xml

BODY = "<result><alldata><data><year>2024</year></data></alldata></result>"


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        (BODY, None),
        (BODY + "\n<!-- end -->\n", None),
        ("<?xml version='1.0'?>\n" + BODY, None),
        (BODY + BODY, "malformed"),
        (BODY + "junk<x/>", "malformed"),
        (BODY + " tail", "malformed"),
        (BODY[:-5], "malformed"),
    ],
)
def test_only_one_document_is_usable(spark, body, reason):
    replies = spark.createDataFrame([(1, bytearray(body.encode()))], "reply_id long, body binary")
    assert xml.parse_replies(replies, xml.FACT_DOCUMENT).first()["reason"] == reason


def test_bodies_are_parsed_once(spark):
    replies = spark.createDataFrame([(1, bytearray(b""))], "reply_id long, body binary")
    shown = io.StringIO()
    with redirect_stdout(shown):
        xml.fact_records(xml.parse_replies(replies, xml.FACT_DOCUMENT)).explain()
    assert shown.getvalue().lower().count("from_xml") + shown.getvalue().count("xmltostructs") == 1


def test_line_break_after_digits_is_junk(spark):
    row = spark.range(1).select(
        values.lenient_number(F.lit("12\n")).alias("month_value"),
        values.annual_integer(F.lit("12\n")).alias("year_value"),
        values.valid_year(F.lit("2024\n")).alias("year"),
    )
    assert tuple(row.first()) == (None, None, False)


def test_tier_change_across_a_missing_year(spark):
    rows = [("a", "N", 2021, "Premier League City"), ("a", "N", 2023, "Second Division City")]
    facts = spark.createDataFrame(rows, "destination string, definition string, year long, city_category string")
    changes = reports.tier_changes(facts).collect()
    assert [(r["year"], r["previous_category"]) for r in changes] == [(2023, "Premier League City")]
