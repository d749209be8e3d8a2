"""Operators on pages, conversations and embeddings, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools

import numpy as np
import pytest

from lodgeflow.llm import chat, html_text, near_vectors, warc


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<article><h1>T &amp; U</h1><p>One <b>t</b>wo<p>three</article><footer>f</footer>", "T & U One two three"),
        ("<nav>menu</nav><main><p>Body</p><div class='ad'>buy</div></main>", "Body"),
        ("<body><div><p>Long text here</p><p>more</p></div><div id='comments'><p>first!</p></div>", "Long text here more"),
        ("<script>var a='</p>'</script><p>a\n  b</p><style>p{}</style><form>x</form>", "a b"),
        ("<aside>never closed", ""),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "Plain words that make up the story of this page, one after another, for a good while."


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='content no-sidebar'><p>{0}</p><p>{0}</p></div>",
        "<body><div class='elementor-widget'><p>{0}</p></div><div class='elementor-widget'><p>{0}</p></div>",
        "<body><div class='header-fixed'><p>{0}</p><p>{0}</p></div>",
        "<body><div class='header'><h1>{0}</h1><p>{0}</p></div>",
        "<html><head><title>t</title><body><p>{0}</p><p>{0}</p>",
        "<html><head><title>t</title><p>{0}</p><p>{0}</p>",
        "<body><div><p class='notice'>We use cookies.<p>{0}</p><p>{0}</p></div>",
        "<body><ul><li class='ad'>Buy this<li>{0}<li>{0}</ul>",
        "<body><div class='site-footer'>Imprint</div><div><p>{0}</p><p>{0}</p></div><div class='adSlot-300'>Buy</div>",
    ],
)
def test_wrappers_and_unclosed_elements_keep_the_article(page):
    assert html_text.main_text(page.format(LONG)) == f"{LONG} {LONG}"


def test_short_paragraphs_beside_the_densest_block_stay():
    page = f"<body><div><h2>Title</h2><p>Short.</p><div><p>{LONG}</p><p>{LONG}</p></div><p>End.</p></div><p><a>Home</a></p>"
    assert html_text.main_text(page) == f"Title Short. {LONG} {LONG} End."


def test_archives_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "x" * 200_000, 5: "", 6: "only"}
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://a/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    folder = tmp_path.as_uri()
    archives = warc.write_archives(warc.with_revisits(pages), folder, "2026-01-01T00:00:00Z").collect()
    rows = warc.read_archives(spark.createDataFrame(archives)).collect()
    assert {r["page_id"]: r["refers_to"] for r in rows} == {1: 3, 2: 5, 3: None, 4: None, 5: None, 6: None}
    for r in rows:
        payload = (html[r["page_id"]] or "").encode()
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == payload
    assert warc.write_archives(warc.with_revisits(pages.limit(0)), folder, "").count() == 0


def test_damaged_archive_is_refused():
    record = warc.record_bytes(1, None, b"payload", None, "2026-01-01T00:00:00Z")
    assert next(warc.read_records(io.BytesIO(record))).payload == b"payload"
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(record[:-9])))


def legal(roles: list[str]) -> bool:
    turns = roles[1:] if roles[:1] == ["system"] else roles
    return bool(turns) and len(turns) % 2 == 0 and turns == ["user", "assistant"] * (len(turns) // 2)


def least_cost(roles: tuple[str, ...]) -> int:
    """The cheapest repair, by trying every relabelling, merge and insertion."""
    best = 99
    for taken in itertools.product(chat.ROLES, repeat=len(roles)):
        relabels = chat.RELABEL_COST * sum(a != b for a, b in zip(roles, taken, strict=True))
        for merged in itertools.product((False, True), repeat=len(roles)):
            if any(m and (i == 0 or taken[i] != taken[i - 1]) for i, m in enumerate(merged)):
                continue
            kept = [t for t, m in zip(taken, merged, strict=True) if not m]
            cost = relabels + chat.MERGE_COST * sum(merged)
            for extra in range(len(kept) + 4):
                whole = len(kept) + extra
                pairs = ["user", "assistant"] * 9
                targets = [pairs[:whole], ["system", *pairs][:whole]]
                if any(legal(t) and is_within(kept, t) for t in targets):
                    best = min(best, cost + chat.INSERT_COST * extra)
                    break
    return best


def is_within(part: list[str], whole: list[str]) -> bool:
    rest = iter(whole)
    return all(x in rest for x in part)


def test_repairs_are_cheapest_and_legal(spark):
    cases = [c for n in (1, 2, 3) for c in itertools.product(chat.ROLES, repeat=n)]
    rows = [(i, t, role, f"{t}") for i, case in enumerate(cases) for t, role in enumerate(case)]
    table = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(spark, table).collect():
        written = [part.split("\n")[0] for part in r["text"].split(chat.OPEN)[1:]]
        assert legal(written), (cases[r["conv_id"]], written)
        assert r["cost"] == least_cost(cases[r["conv_id"]]), cases[r["conv_id"]]


def test_long_conversations_are_repaired_in_parts(spark, monkeypatch):
    roles = ["user", "user", "assistant", "system", None, "assistant", "bot"]
    rows = [(None, t, roles[t * t % 7], None if t == 3 else f"t{t}<|im_end|>") for t in range(40)]
    table = spark.createDataFrame([*rows, (1, None, "user", "x")], "conv_id long, turn long, role string, text string")
    whole = {r["conv_id"]: (r["cost"], r["text"]) for r in chat.format_conversations(spark, table).collect()}
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    parts = chat.format_conversations(spark, table).orderBy("part").collect()
    for conversation, (cost, text) in whole.items():
        own = [r for r in parts if r["conv_id"] == conversation]
        assert "".join(r["text"] for r in own) == text and {r["cost"] for r in own} == {cost}
    assert chat.format_conversations(spark, table.limit(0)).count() == 0


def links_by_all_pairs(vectors):
    """Each vector's number of links and the smallest number that they lead to."""
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= near_vectors.COSINE
    component = np.arange(len(vectors))
    while True:
        least = np.where(linked, component, len(vectors)).min(axis=1)
        if (least == component).all():
            return {i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(len(vectors))}
        component = least


def test_loose_groups_are_counted_without_their_pairs(spark, monkeypatch):
    draw = np.random.default_rng(8)
    rows = draw.standard_normal((3000, 64))
    rows[:2400] = rows[0] + 0.215 * np.linalg.norm(rows[0]) / 8 * draw.standard_normal((2400, 64))
    rows[2400:2500] = rows[:100] + 0.02 * draw.standard_normal((100, 64))  # close copies of some members
    vectors = rows.astype(np.float32).astype(float).tolist()
    stored = {}

    def stage(spark, df, label):
        stored[label] = near_stage(spark, df, label)
        return stored[label]

    near_stage = near_vectors.stage
    monkeypatch.setattr(near_vectors, "stage", stage)
    frame = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>")
    found = near_vectors.near_duplicate_vectors(spark, frame).collect()
    want = links_by_all_pairs(vectors)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    pairs = sum(n for n, _ in want.values())
    assert pairs > 3_000_000
    assert stored["graph"].count() < pairs / 50 and stored["neighbour_lists"].count() < pairs / 50


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((260, 24))
    rows[100:180] = rows[100] + 0.05 * draw.standard_normal((80, 24))  # a crowd
    for i in range(180, 240, 2):
        rows[i + 1] = rows[i] + 0.33 * draw.standard_normal(24)  # pairs around the threshold
    vectors = rows.astype(np.float32).astype(float).tolist()
    want = links_by_all_pairs(vectors)
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    want |= {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    table = [*enumerate(vectors), *((1000 + i, v) for i, v in enumerate(odd))]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    found = near_vectors.near_duplicate_vectors(spark, frame).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert near_vectors.near_duplicate_vectors(spark, frame.limit(0)).count() == 0
