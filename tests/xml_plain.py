"""A plain-Python reading of the landed replies, used only to check the Spark jobs.

It walks each body with the standard library's XML parser, one reply at a time on the test
process, so it is a brute-force restatement of the reply rules, not a data path.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

MARKERS = ("Token invalid", "Token missing")


def blank(text):
    return None if text is None or text == "" else text


def parse(body: bytes):
    """``(reason, root)``: reason is ``token``, ``malformed`` or None (usable)."""
    text = body.decode("latin-1")
    if any(m in text for m in MARKERS):
        return "token", None
    try:
        return None, ET.fromstring(text)
    except ET.ParseError:
        return "malformed", None


def child_text(elem, tag):
    c = elem.find(tag)
    return None if c is None else blank(c.text)


def fact_records(reply_id, root):
    alldata = root.find("alldata")
    datas = [] if alldata is None else alldata.findall("data")
    out = []
    for i, d in enumerate(datas, start=1):
        values = [(v.get("month"), blank(v.text)) for v in d.findall("value")]
        out.append(
            (reply_id, i, child_text(d, "destination"), child_text(d, "content"),
             child_text(d, "market"), child_text(d, "year"), tuple(values))
        )
    return out


def periods(record):
    reply_id, ordinal, dest, definition, market, year, values = record
    first = values[0][1] if values else None
    rows = [(reply_id, ordinal, 0, dest, definition, market, year, "13", first)]
    for pos, (month, value) in enumerate(values, start=1):
        if month:
            rows.append((reply_id, ordinal, pos, dest, definition, market, year, month, value))
    return rows


def population_records(reply):
    reason, root = parse(reply["body"])
    if reason is not None:
        return []
    alldata = root.find("alldata")
    datas = [] if alldata is None else alldata.findall("data")
    out = []
    for i, d in enumerate(datas, start=1):
        v = d.find("value")
        text = None if v is None else v.text
        pop = int(text) if text is not None and text.isascii() and text.isdigit() else None
        out.append((reply["reply_id"], i, reply["destination"], reply["basis"], reply["year"],
                    reply["fetched_at"], pop))
    return out


def latest_usable(replies, request):
    best = {}
    for r in replies:
        reason, _ = parse(r["body"])
        if reason is not None:
            continue
        key = tuple(r[c] for c in request)
        cand = (r["fetched_at"], r["reply_id"])
        if key not in best or cand > best[key]:
            best[key] = cand
    return {v[1] for v in best.values()}
