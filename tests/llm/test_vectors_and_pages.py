"""Vector search and near copies against brute force; main text and archives of made-up pages."""

from __future__ import annotations

import base64
import hashlib
import os
import uuid

import numpy as np
import pytest
from cartwright.llm import jobs
from cartwright.llm.main_text import extract_main_text, fit_weights, main_text
from cartwright.llm.vector_dedup import hash_sizes, near_vectors
from cartwright.llm.vector_search import search_pack, top_k_vectors
from cartwright.llm.warc import read_warc, write_warc
from pyspark.sql import functions as F

VECTORS = "vec_id bigint, embedding array<float>, label int, id string"


def sample_vectors():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    near = np.concatenate([base + rng.standard_normal(base.shape) * s for s in (0, 0, 0.02, 0.15, 0.3, 0.4)])
    rows = [(k, v.astype(np.float32).tolist(), k % 40 % 3) for k, v in enumerate(near)]
    odd = [None, [None] + [0.1] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [0.0] * 16, [], [1.0, 2.0]]
    rows += [(len(rows) + k, v, 0) for k, v in enumerate(odd)]
    return [(*r, "clash") for r in rows] + [(900, rows[0][1], None, "clash")]


def whole(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def test_near_vectors_match_brute_force(spark):
    rows = sample_vectors()
    got = {r[0]: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    own = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows if whole(v) and any(v) and label is not None}
    label = {i: g for i, _, g, _ in rows}
    links = {i: [j for j in own if j != i and len(own[j]) == len(own[i]) and label[i] == label[j] and own[i] @ own[j] >= 0.93] for i in own}
    group = {i: i for i, *_ in rows}
    for _ in rows:
        group |= {i: min([group[i], *(group[j] for j in js)]) for i, js in links.items()}
    want = {i: (len(links.get(i, [])), group[i], group[i] == i) for i in group}
    assert sum(n for n, *_ in want.values()) > 300
    # A link just above the threshold may be missed once in a thousand.
    assert sum(got[i] != want[i] for i in want) <= 2


def test_pairs_just_above_the_threshold_are_found_in_a_large_label(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((6000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = rng.standard_normal((500, 64))
    aside -= (aside * base[:500]).sum(axis=1)[:, None] * base[:500]
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    near = np.concatenate([c * base[a : a + 250] + np.sqrt(1 - c * c) * aside[a : a + 250] for a, c in ((0, 0.9305), (250, 0.9295))])
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate([base, near]))]
    got = {r["vec_id"]: r["component_id"] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("n_links > 0").collect()}
    assert sum(got.get(6000 + k) == k for k in range(250)) >= 247
    assert set(got) <= {*range(250), *range(6000, 6250)}


def test_hashing_grows_slower_than_the_vectors():
    work = [tables * (256 + 2 * directions) for tables, directions in (hash_sizes(10**n, 0.93) for n in range(4, 10))]
    assert all(more < 2.5 * less for less, more in zip(work[:-1], work[1:], strict=True))


def test_search_matches_brute_force_with_ties(spark):
    rows = sample_vectors()
    found = top_k_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 7 == 0, k=5).collect()
    own = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64) for i, v, *_ in rows if whole(v)}
    want = set()
    for q in (i for i in own if i % 7 == 0):
        scores = sorted((-int(own[q] @ v), i) for i, v in own.items() if i != q and len(v) == len(own[q]))[:5]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == want


def test_blocks_below_the_bound_change_nothing():
    rng = np.random.default_rng(8)
    vectors = np.sort(rng.integers(-300, 300, (500, 4)), axis=0)
    ids = np.arange(500)
    one, scores = search_pack(ids, vectors, ids[:50], vectors[:50], 3, block=4)
    other, same = search_pack(ids, vectors, ids[:50], vectors[:50], 3, block=500)
    assert (one == other).all() and (scores == same).all()


def test_empty_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert near_vectors(none).count() == 0 and top_k_vectors(none, F.lit(True)).count() == 0


# The pages below are made up for the tests.
STORY = "<h1>Rain &amp; wind</h1><p>It rained the whole\n day, <b>they</b> said.</p><p>Then the wind came &lt;late&gt;.</p>"
WANT = "Rain & wind\nIt rained the whole day, they said.\nThen the wind came <late>."


def test_main_text_of_several_layouts():
    weights = fit_weights()
    menu = "<ul>" + "<li><a href='/'>A menu entry</a></li>" * 9 + "</ul>"
    talk = "<p>I think this is a very long comment by a reader of the page.</p>" * 9
    for page in (
        f"<html><head><title>t</title><script>if (a < b) x('<p>')</script></head><nav>{menu}</nav><article>{STORY}</article><footer><p>Rights reserved by all of us here</p></footer>",
        f"<div id='menu'>{menu}</div><div class='content'>{STORY}</div><div id='comments'>{talk}</div>",
        f"<header>{menu}</header><main>{STORY}</main><aside class=sidebar>{talk}</aside><!-- <p>hidden</p> --><style>p {{}}</style>",
        f"<div class='cookie-notice'><p>We use cookies on all of our pages.</p></div><div class='post-body'>{STORY}</div><form><label>Your name</label></form>",
    ):
        assert main_text(page, weights) == WANT
    assert main_text("", weights) == "" and main_text("<p", weights) == "" and main_text("plain text", weights) == "plain text"
    assert len(main_text("<article><p>" + "long text " * 300_000, weights)) == 2_999_999


@pytest.mark.parametrize("tag", ["<svg/>", "<svg class='a > b' href=/x />", "<SVG viewBox='0 0 9 9'/>", "<svg-icon name=x></svg-icon>", "<title-bar></title-bar>", "<svg href=/x/>drawn</svg>", "<svg><text>drawn</text></svg>", "<head/x>"])
def test_main_text_goes_on_after_drawings_and_custom_elements(tag):
    assert main_text(f"{tag}<article>{STORY}</article>", fit_weights()) == WANT


def test_main_text_of_the_sample_pages(spark, odd):
    pages = jobs.table(spark, odd, "pages")
    found = extract_main_text(pages.withColumn("text", F.lit("clash")))
    assert found.count() == pages.count()
    rows = found.join(pages.select("page_id", "html"), "page_id").where("html IS NOT NULL").collect()
    assert all(r["text"].split("\n")[0] and "©" not in r["text"] for r in rows)


def test_archives_read_back(spark, scratch):
    rows = [(k, f"http://e.example/{k}", t, "clash") for k, t in enumerate(["a", None, "", "é\r\n\r\nWARC/1.1\r\n", "a", "b" * 3_000_000, "a"])] + [(None, None, "c", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    folders = [f"file://{scratch}/warc-{uuid.uuid4().hex}" for _ in range(2)]
    for folder, frame in zip(folders, (pages, pages.orderBy(F.desc("page_id")).repartition(3)), strict=True):
        write_warc(frame, folder, roll_bytes=100)
    got = {r["page_id"]: r for r in read_warc(spark, folders[0]).collect()}
    last = {"a": 6, "": 2}
    for page, url, html, _ in rows:
        data, own = (html or "").encode(), got[page]
        assert (own["url"], own["payload_bytes"], own["payload_digest"]) == (url, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = last.get(html or "", page)
        assert (own["record_type"], own["refers_to"]) == (("response", None) if original == page else ("revisit", original))
        assert own["payload"] == ((html or "") if original == page else None)
    files = [{n: open(os.path.join(f[7:], n), "rb").read() for n in os.listdir(f[7:]) if n.endswith(".gz") and n[0] != "."} for f in folders]
    assert files[0] == files[1] and len(files[0]) > 3
    empty = f"file://{scratch}/warc-{uuid.uuid4().hex}"
    write_warc(pages.limit(0), empty)
    assert read_warc(spark, empty).count() == 0
