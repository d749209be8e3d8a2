"""Parsing landed XML replies with Spark's ``from_xml``.

Replies are stored as ISO-8859-1 bytes next to the request that produced them. A reply is
*usable* when it is not an authentication error and is one well-formed XML document; every
other reply is *rejected* with a reason, so it can be quarantined instead of parsed as data.

``from_xml`` parses each body against a declared schema (no inference), keeps repeated elements as
arrays in document order, and reports malformed bodies through a corrupt record column instead of
failing the job. Whether a body is a single document, and list items at any depth, take a small
Python function.
"""

from __future__ import annotations

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.constants import ANNUAL_MONTH, REPLY_CHARSET, TOKEN_ERROR_MARKERS

S = T.StringType()
CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}

VALUE = T.StructType([T.StructField("_VALUE", S), T.StructField("_month", S)])
FACT_RECORD = T.StructType(
    [T.StructField(n, S) for n in ("destination", "content", "market", "year")]
    + [T.StructField("value", T.ArrayType(VALUE))]
)
POPULATION_RECORD = T.StructType(
    [T.StructField(n, S) for n in ("destination", "content", "year")]
    + [T.StructField("value", T.ArrayType(S))]
)
VALUE_OUT = T.StructType([T.StructField("month", S), T.StructField("value", S)])
CODE_ITEM = T.StructType([T.StructField("code", S), T.StructField("label", S)])


def _document(records: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("alldata", T.StructType([T.StructField("data", T.ArrayType(records))])),
            T.StructField("list", T.StructType([T.StructField("item", T.ArrayType(records))])),
            T.StructField(CORRUPT, S),
        ]
    )


FACT_DOCUMENT = _document(FACT_RECORD)
POPULATION_DOCUMENT = _document(POPULATION_RECORD)
CODE_DOCUMENT = _document(CODE_ITEM)


def body_text(body="body") -> Column:
    """The reply body decoded from ISO-8859-1."""
    return F.decode(F.col(body) if isinstance(body, str) else body, REPLY_CHARSET)


def token_error(text: Column) -> Column:
    cond = None
    for marker in TOKEN_ERROR_MARKERS:
        hit = text.contains(marker)
        cond = hit if cond is None else cond | hit
    return F.coalesce(cond, F.lit(False))


@F.arrow_udf(T.BooleanType())
def one_document(bodies: pa.Array) -> pa.Array:
    """Whether each body is one well-formed document, with nothing but comments and the like around its root.

    ``from_xml`` stops reading at the end of the root element, so it takes no notice of what follows.
    """

    def check(body: bytes | None) -> bool:
        try:
            expat.ParserCreate(REPLY_CHARSET).Parse(body or b"", True)
        except expat.ExpatError:
            return False
        return True

    return pa.array([check(body.as_py()) for body in bodies], pa.bool_())


def parse_replies(replies: DataFrame, document: T.StructType) -> DataFrame:
    """Replies with ``doc`` (the parsed document) and ``reason`` (NULL when usable).

    ``reason`` is ``token`` for authentication errors and ``malformed`` for bodies that are not
    one well-formed document.
    """
    text = body_text("body")
    # a generator is evaluated once, however many columns and filters use the parsed document
    once = F.inline(
        F.array(
            F.struct(
                text.alias("_text"),
                F.from_xml(text, document, XML_OPTIONS).alias("doc"),
                F.col("_closed"),
            )
        )
    )
    parsed = replies.withColumn("_closed", one_document("body")).select(*[c for c in replies.columns if c != "body"], once)
    well_formed = F.col(f"doc.{CORRUPT}").isNull() & F.col("doc").isNotNull() & F.col("_closed")
    reason = (
        F.when(token_error(F.col("_text")), F.lit("token"))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed"))
    )
    return parsed.withColumn("reason", reason).drop("_text", "_closed")


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def fact_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``<data>`` of each usable fact reply, with its ``<value>`` list in order.

    ``keep`` names reply columns (such as ``fetched_at``) to carry along.
    """
    keep = keep or []
    usable = parsed.filter(F.col("reason").isNull())
    exploded = usable.select(
        "reply_id", *keep, F.posexplode("doc.alldata.data").alias("_pos", "r")
    )
    value_list = F.transform(
        F.col("r.value"),
        lambda v: F.struct(v["_month"].alias("month"), _blank_to_null(v["_VALUE"]).alias("value")),
    )
    return exploded.select(
        "reply_id",
        (F.col("_pos") + 1).cast("bigint").alias("ordinal"),
        *keep,
        _blank_to_null(F.col("r.destination")).alias("destination"),
        _blank_to_null(F.col("r.content")).alias("definition"),
        _blank_to_null(F.col("r.market")).alias("market"),
        _blank_to_null(F.col("r.year")).alias("year"),
        F.coalesce(value_list, F.array().cast(T.ArrayType(VALUE_OUT))).alias("value_list"),
    )



def unnest_periods(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat extract rows: the annual row from the first value, then one row per dated value.

    The annual row (``value_pos`` 0, month ``13``) takes the text of the record's first
    ``<value>`` whatever its month attribute, so a record without an annual figure repeats its
    first monthly text. Then every ``<value>`` with a non-empty ``month`` attribute gives a row
    with its 1-based position. One generator over one array does it in a single pass.
    """
    keep = keep or []
    first = F.try_element_at(F.col("value_list"), F.lit(1))
    annual = F.struct(
        F.lit(0).cast("bigint").alias("value_pos"),
        F.lit(str(ANNUAL_MONTH)).alias("month"),
        first["value"].alias("value"),
    )
    dated = F.filter(
        F.transform(
            F.col("value_list"),
            lambda v, i: F.struct(
                (i + 1).cast("bigint").alias("value_pos"),
                v["month"].alias("month"),
                v["value"].alias("value"),
            ),
        ),
        lambda e: e["month"].isNotNull() & (e["month"] != ""),
    )
    periods = F.concat(F.array(annual), dated)
    return records.select(
        "reply_id",
        "ordinal",
        *keep,
        "destination",
        "definition",
        "market",
        "year",
        F.inline(periods),
    ).select(
        "reply_id",
        "ordinal",
        "value_pos",
        *keep,
        "destination",
        "definition",
        "market",
        "year",
        "month",
        "value",
    )


def population_records(parsed: DataFrame) -> DataFrame:
    """One row per ``<data>`` of each usable population reply with its first value as bigint.

    Code, basis and year come from the request row, never from the body. The value counts only
    when it is digits alone; an empty element or ``12 300`` gives NULL.
    """
    usable = parsed.filter(F.col("reason").isNull())
    exploded = usable.select(
        "reply_id",
        "destination",
        "basis",
        "year",
        "fetched_at",
        F.posexplode("doc.alldata.data").alias("_pos", "r"),
    )
    first = F.try_element_at(F.col("r.value"), F.lit(1))
    population = F.when(first.rlike(r"^[0-9]+\z"), first.try_cast("bigint"))
    return exploded.select(
        "reply_id",
        (F.col("_pos") + 1).cast("bigint").alias("ordinal"),
        "destination",
        "basis",
        "year",
        "fetched_at",
        population.alias("population"),
    )


def market_items(parsed: DataFrame) -> DataFrame:
    """``(reply_id, ordinal, code, label)`` for every ``<data>`` element of a market list."""
    return _numbered(parsed.filter(F.col("reason").isNull()), F.col("doc.alldata.data"))


@F.arrow_udf(T.ArrayType(CODE_ITEM))
def elements_with_code(bodies: pa.Array) -> pa.Array:
    """The texts of ``code`` and ``label`` of every element, at any depth, that has both; NULL if malformed."""

    def items(body: bytes | None) -> list[dict[str, str]] | None:
        try:
            root = ElementTree.fromstring(body or b"", ElementTree.XMLParser(encoding=REPLY_CHARSET))
        except ElementTree.ParseError:
            return None
        pairs = ((e.find("code"), e.find("label")) for e in root.iter())
        return [{"code": c.text or "", "label": n.text or ""} for c, n in pairs if c is not None and n is not None]

    return pa.array([items(b.as_py()) for b in bodies], pa.list_(pa.struct([("code", pa.string()), ("label", pa.string())])))


def listed_items(replies: DataFrame) -> DataFrame:
    """``(reply_id, ordinal, code, label)`` for every element, at any depth, that has both.

    Other elements (such as the ``<meta>`` block) are skipped before ordinals are assigned.
    """
    usable = replies.filter(~token_error(body_text()))
    return _numbered(usable, elements_with_code("body"))


def _numbered(replies: DataFrame, items: Column) -> DataFrame:
    exploded = replies.select("reply_id", F.posexplode(items).alias("_pos", "e"))
    return exploded.select(
        "reply_id",
        (F.col("_pos") + 1).cast("bigint").alias("ordinal"),
        F.col("e.code").alias("code"),
        F.col("e.label").alias("label"),
    )
