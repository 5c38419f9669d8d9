"""Main text, archive records and top scores, on small inputs made up for these tests."""

from __future__ import annotations

import gzip
import itertools
import json
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from greenboard.llm import main_text, top_scores, warc

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div id="cookie-notice">We use cookies to make this site better for you. <button>OK</button></div>
<header class="site"><a href="/">Site</a><p>The best site of them all for news</p></header><nav><ul><li><a>Home</a></ul></nav>
<article><header><h1>A &amp; B</h1></header><p>The first paragraph of the text,<br>with a line break.<p>Short.</p>
<div class="ad">Buy this now! It is very good and very cheap.</div><script>var t = "</p>";</script>
<p>And the second&nbsp;paragraph\n  goes on with <b>bold</b>ness.</p><form><p>Sign up for our letter and get news each day.</p></form></article>
<aside><p>Some other story that many people have read today and liked a lot.</p></aside>
<section id="comments"><article class="comment"><p>I have a long opinion about all of this, and here it is.</p></article></section>
<footer>&copy; all of us</footer>"""


def test_main_text_is_the_article_alone():
    assert main_text.main_text(PAGE) == ("A & B The first paragraph of the text, with a line break. Short. "
                                         "And the second paragraph goes on with boldness.")


@pytest.mark.parametrize("start", ["<body>", "", "<div>"])
def test_a_head_without_end_tag_ends_where_the_text_begins(start):
    page = PAGE.replace("</head><body>", start)
    assert main_text.main_text(page) == main_text.main_text(PAGE)
    assert warc.plain_text(page) == warc.plain_text(PAGE)


def test_layout_words_of_the_whole_page_are_no_evidence():
    text = "word " * 39 + "end."
    page = f'<html class="no-sidebar"><body class="has-sidebar" id="nav"><div id="content"><p>{text}</p></div></body></html>'
    assert main_text.main_text(page) == text


PARAGRAPHS, ARTICLE = "<p>" + "word " * 45 + "end.</p>", " ".join(["word " * 45 + "end."] * 3)


@pytest.mark.parametrize("page, text", [
    (f"<form id=page><ul class=menu><li><a>Home</a></ul>{PARAGRAPHS * 3}<div class=footer>All of us</div></form>", ARTICLE),
    (f'<div id="page" class="has-sidebar"><article>{PARAGRAPHS * 3}</article><div class="sidebar"><p>x</div></div>', ARTICLE),
    (f'<article class="post has-comments">{PARAGRAPHS * 3}</article><section id="comments"><article><p>'
     + "I say so. " * 300 + "</article></section>", ARTICLE),
    ("<p>Hello there</p>", "Hello there"), ("<ul><li><a>Home</a><li><a>About us</a></ul>", ""),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article>", "So x=2 holds.")])
def test_layouts_around_and_inside_an_article(page, text):
    assert main_text.main_text(page) == text


def test_a_page_of_several_megabytes_keeps_its_text(spark):
    pages = spark.createDataFrame([(1, None, f"<nav>Home</nav><main>{PARAGRAPHS * 15_000}</main>")], "page_id long, url string, html string")
    assert len(main_text.main_texts(pages).first()["text"]) == 15_000 * 230 - 1


def test_main_text_of_odd_pages(spark):
    for html in (None, "", "<![foo[ x", "<p", "</", "<a href='", "&#x110000;", "<b>" * 2000, "<![CDATA[x]]>", "</p>" * 50):
        assert isinstance(main_text.main_text(html), str)
    pages = spark.createDataFrame([(1, None, PAGE, "x"), (1, None, PAGE, "x"), (None, "u", None, None)],
                                  "page_id long, url string, html string, text string")
    got = main_text.main_texts(pages).collect()
    assert sorted(len(r["text"]) for r in got) == [0, 112, 112]
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_cut_is_as_cheap_as_the_best_labelling():
    dice = random.Random(0)
    for _ in range(200):
        n = dice.randint(1, 8)
        evidence = [dice.randint(-5, 5) for _ in range(n)]
        edges = [(a, b, dice.randint(1, 4)) for a in range(n) for b in range(a + 1, n) if dice.random() < 0.4]

        def cost(labels):
            own = sum(max(-e, 0) if keep else max(e, 0) for e, keep in zip(evidence, labels))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(main_text.content_side(evidence, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_archive_files_give_linked_records(spark, tmp_path):
    def record(kind, name, block):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: http://{name}/\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T</title><p>Café</p><p>x".encode("latin-1")
    (tmp_path / "a.warc").write_bytes(record("warcinfo", "i", b"a: b") + record("response", "r", page) + record("response", "s", b""))
    found = warc.derivatives(warc.read_records(spark, str(tmp_path / "a.warc")))
    rows = {(r["refers_to"], r["type"]): r for r in found.collect()}
    assert set(rows) == {(name, kind) for name in ("<r>", "<s>") for kind in ("metadata", "conversion")}
    _, headers, text = warc.split_headers(bytes(rows["<r>", "conversion"]["record"]))
    assert text.decode() == "T\nCafé\nx"
    assert headers["WARC-Refers-To"] == "<r>" and headers["WARC-Block-Digest"] == warc.digest(text)
    about = json.loads(warc.split_headers(bytes(rows["<r>", "metadata"]["record"]))[2])
    assert about["conversion"] == headers["WARC-Record-ID"] and about["complete"] and about["title"] == "T"
    warc.write_records(found, str(tmp_path / "out"))
    back = warc.read_records(spark, str(tmp_path / "out"))
    assert back.count() == 4 and warc.derivatives(back).count() == 0
    odd = spark.createDataFrame([(None,), (bytearray(b""),), (bytearray(b"\xff\r\n\r\n"),)], "record binary")
    assert warc.derivatives(odd).count() == 0


def test_archive_files_of_any_version_keep_records_whole(spark, tmp_path):
    def record(name, block, missing=0):
        return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\n"
                f"Content-Length: {len(block) + missing}\r\n\r\n").encode() + block + b"\r\n\r\n"

    blocks = {"a": b"HTTP/1.1 200 OK\r\n\r\n<p>x", "b": b"HTTP/1.1 200 OK\r\n\r\n<p>x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\ny",
              "c": b"", "d": b"HTTP/1.1 200 OK\r\n\r\n<p>broken", "e": b"HTTP/1.1 200 OK\r\n\r\n<p>last"}
    content = b"".join(record(name, block, 7 * (name == "d")) for name, block in blocks.items())
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content))
    got = [warc.split_headers(bytes(r["record"])) for r in warc.read_records(spark, str(tmp_path / "*.warc*")).collect()]
    assert sorted((h["WARC-Record-ID"], body.removesuffix(b"\r\n\r\n")) for _, h, body in got) \
        == sorted((f"<{name}>", block) for name, block in blocks.items() for _ in range(2))


def test_bodies_are_decoded_as_far_as_they_can_be_read():
    text = " ".join(str(i * 7919 % 10007) for i in range(5000)).encode()
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(text), "deflate": zlib.compress(text), "br": pa.Codec("brotli").compress(text, asbytes=True)}
    for coding, body in [*packed.items(), ("deflate", raw.compress(text) + raw.flush())]:
        chunked = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (body[:1000], body[1000:])) + b"0\r\n\r\n"
        headers = {"Content-Encoding": coding, "transfer-encoding": "chunked"}
        assert warc.decoded_body(headers, chunked) == (text, [])
        assert warc.decoded_body(headers, body) == (text, [])  # stored without the framing
        part, failed = warc.decoded_body({"Content-Encoding": coding}, body[:-2000])
        assert failed == [coding] and len(part) > 5000 and text.startswith(part)
    assert warc.decoded_body({"Content-Encoding": "unknown"}, b"x") == (b"", ["unknown"])


def test_top_scores_equal_comparing_all(spark):
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(400, 12)).round(2)
    vectors[100:250] = vectors[100]  # a large group of equal ones
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (950, [1.0, None], "x"), (1000, [math.nan] * 12, "x"), (1050, [math.inf], "x"), (None, [1.0], "x"),
           (450, [0.5, -0.25], "x"), rows[3], rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string").repartition(4)
    got = top_scores.top_scores(table, F.col("vec_id") % 50 == 0, 5).collect()
    whole = {i: np.floor(256 * v).astype(int) for i, v in enumerate(vectors)} | {450: np.array([128, -64] + [0] * 10)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == want and len(got) == len(want)
    assert top_scores.top_scores(table.limit(0), F.lit(True), 5).count() == 0
    assert top_scores.top_scores(table.where("vec_id < 3"), F.lit(True), 5).count() == 6
