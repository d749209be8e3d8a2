"""XML reply jobs against a brute-force reading of the same replies (see ``xml_plain``)."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lodgeflow.plans import replies
from lodgeflow.sources import xml
from tests import xml_plain as ref
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _replies(folder, name):
    return pq.read_table(os.path.join(data_dir(), folder, f"{name}.parquet")).to_pylist()


def _bag(rows):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_responses(spark, folder):
    want = []
    for source in ("fact_replies", "population_replies"):
        for r in _replies(folder, source):
            reason, _ = ref.parse(r["body"])
            if reason:
                want.append((source, r["reply_id"], r["destination"], r["year"], reason))
    got = replies.rejected_responses(spark, os.path.join(data_dir(), folder)).collect()
    assert _bag(map(tuple, got)) == _bag(want)
    assert want, "the tables hold rejected replies"


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_observations_and_periods(spark, folder):
    records = []
    for r in _replies(folder, "fact_replies"):
        reason, root = ref.parse(r["body"])
        if reason is None:
            records += ref.fact_records(r["reply_id"], root)
    tables = os.path.join(data_dir(), folder)
    got = [
        (r.reply_id, r.ordinal, r.destination, r.definition, r.market, r.year,
         tuple((v.month, v.value) for v in r.value_list))
        for r in replies.xml_observations(spark, tables).collect()
    ]
    assert _bag(got) == _bag(records)
    want_periods = [p for rec in records for p in ref.periods(rec)]
    got_periods = [tuple(r) for r in replies.unnest_periods(spark, tables).collect()]
    assert _bag(got_periods) == _bag(want_periods)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_keeps_only_reply_in_force(spark, folder):
    rows = _replies(folder, "fact_replies")
    keep = ref.latest_usable(rows, ["destination", "definition", "year"])
    want = []
    for r in rows:
        if r["reply_id"] in keep:
            _, root = ref.parse(r["body"])
            for rec in ref.fact_records(r["reply_id"], root):
                for p in ref.periods(rec):
                    want.append((*p[3:], r["reply_id"], r["fetched_at"]))
    got = replies.ingest_fact_replies(spark, os.path.join(data_dir(), folder)).collect()
    assert _bag(map(tuple, got)) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_population(spark, folder):
    want = [x for r in _replies(folder, "population_replies") for x in ref.population_records(r)]
    got = replies.xml_population(spark, os.path.join(data_dir(), folder)).collect()
    assert _bag(map(tuple, got)) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_code_lists(spark, folder):
    want_dest, want_mkt = [], []
    for r in _replies(folder, "code_replies"):
        reason, root = ref.parse(r["body"])
        assert reason is None
        if r["list_kind"] == "destinations":
            items = [e for e in root.iter() if e.find("code") is not None and e.find("label") is not None]
            target = want_dest
        else:
            items = root.find("alldata").findall("data")
            target = want_mkt
        for i, e in enumerate(items, start=1):
            target.append((r["reply_id"], i, e.find("code").text, e.find("label").text))
    tables = os.path.join(data_dir(), folder)
    assert _bag(map(tuple, replies.xml_destination_codes(spark, tables).collect())) == _bag(want_dest)
    assert _bag(map(tuple, replies.xml_market_codes(spark, tables).collect())) == _bag(want_mkt)


def test_ingested_code_lists_equal_parsed_tables(spark, sf001):
    ingested = replies.ingest_code_lists(spark, sf001)
    parsed = replies.last_per_key(spark, sf001).select("list_kind", "code", "label")
    assert ingested.exceptAll(parsed).isEmpty() and parsed.exceptAll(ingested).isEmpty()


def test_hand_written_reply(spark):
    # made-up reply bodies for the test: one with a missing annual figure, one token error,
    # one truncated document
    doc = (
        '<?xml version="1.0" encoding="ISO-8859-1"?><result><alldata><data>'
        "<destination>AAA</destination><content>NG</content><market>ZZ</market><year>2024</year>"
        '<value month="1">10</value><value month="2"/><value month="">5</value>'
        '<value month="3">20</value></data></alldata></result>'
    )
    bodies = [(1, doc), (2, "Token invalid"), (3, doc[:60])]
    df = spark.createDataFrame(
        [(i, b.encode("latin-1")) for i, b in bodies], "reply_id long, body binary"
    )
    parsed = xml.parse_replies(df, xml.FACT_DOCUMENT)
    reasons = {r.reply_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "token", 3: "malformed"}
    rows = xml.unnest_periods(xml.fact_records(parsed)).orderBy("value_pos").collect()
    assert [(r.value_pos, r.month, r.value) for r in rows] == [
        (0, "13", "10"), (1, "1", "10"), (2, "2", None), (4, "3", "20"),
    ]


def test_only_single_documents_are_usable(spark):
    # made-up reply bodies for the test: unusual but well-formed ones, and some that are not one document
    usable = {
        "longer root name": "<all><alldata><data/></alldata></all>",
        "closing tag in a comment": "<a><!-- </a> --><alldata/></a>",
        "nested element of the root's name": "<data><alldata><data/></alldata></data>",
        "white space after the root": "<a><alldata/></a>" + " " * 1_000_000,
        "comment after the root": "<a/><!-- end -->",
    }
    refused = {
        "two roots": "<a></a><a></a>",
        "text after the root": "<a></a> more",
        "no root": "",
        "open root": "<a><alldata></alldata>",
    }
    rows = [(name, body.encode("latin-1")) for name, body in (usable | refused).items()]
    parsed = xml.parse_replies(spark.createDataFrame(rows, "reply_id string, body binary"), xml.FACT_DOCUMENT)
    reasons = {r.reply_id: r.reason for r in parsed.collect()}
    assert reasons == dict.fromkeys(usable) | dict.fromkeys(refused, "malformed")


def test_list_items_keep_empty_labels_and_whole_texts(spark):
    # a made-up list reply for the test
    body = "<r><i><code>1</code><label/></i><i><code><![CDATA[a]]>b</code><label>x<!-- c -->y</label></i></r>"
    items = xml.listed_items(spark.createDataFrame([(1, body.encode())], "reply_id long, body binary"))
    assert sorted(map(tuple, items.collect())) == [(1, 1, "1", ""), (1, 2, "ab", "xy")]


def test_latin1_label_decodes(spark):
    body = '<result><alldata><data><code>ZRH</code><label>Zürich</label></data></alldata></result>'
    df = spark.createDataFrame([(1, body.encode("latin-1"))], "reply_id long, body binary")
    items = xml.market_items(xml.parse_replies(df, xml.CODE_DOCUMENT))
    assert [r.label for r in items.collect()] == ["Zürich"]
    assert items.filter(F.col("code") == "ZRH").count() == 1


def test_list_items_are_found_at_any_depth(spark):
    # made-up list replies for the test: items under two parents, and a truncated one
    doc = (
        '<?xml version="1.0" encoding="ISO-8859-1"?><reply><meta><code>7</code></meta>'
        "<list><item><code>A</code><label>Århus &amp; Ø</label></item></list>"
        "<more><page><entry><label>Bern</label><code>B</code></entry></page></more>"
        "<city><code>C</code><label>Cork</label></city></reply>"
    )
    bodies = [(1, doc.encode("latin-1")), (2, doc[:150].encode("latin-1"))]
    items = xml.listed_items(spark.createDataFrame(bodies, "reply_id long, body binary"))
    assert sorted(map(tuple, items.collect())) == [
        (1, 1, "A", "Århus & Ø"), (1, 2, "B", "Bern"), (1, 3, "C", "Cork"),
    ]
