"""Text extraction, archives and address filters on small made-up pages."""

import gzip
import hashlib
import time

import pytest
from pyspark.sql import functions as F

from spokeflow.llm import url_filter, warc
from spokeflow.llm.html_text import Page, extract_text
from spokeflow.llm.url_filter import judge_urls
from spokeflow.llm.warc import page_record, read_archives, read_records, write_archives
from spokeflow.session import output_path

STORY = "<p>Fish &amp; chips\n cost&nbsp;5 &euro;.<p>A <b>bo</b>ld claim<br>here"


def made_up_pages():
    wrap = lambda inner: f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>{inner}<footer>&copy; us</footer>"
    return [
        (1, "https://a.example/1", wrap(f"<div class='ad'>Buy now, buy a lot of things</div><article><h1>One</h1>{STORY}<script>x='</article>'</script></p></article>")),
        (2, "https://b.example/1", wrap(f"<div class='story s1'>{STORY}<div id=comments>First! I have very much to say about all of this, and more.</div></div><aside>More</aside>")),
        (3, "https://b.example/2", wrap("<div class='story s2'>Short.</div><div class='teasers'><p>Another text that is longer than the story</p></div>")),
        (4, "https://b.example/3", wrap(f"<div class='story s3'>{STORY}</div>")),
        (5, None, None), (6, "no host", ""), (7, "https://b.example/4", "plain < text"), (8, "https://c.example/", "<nav>only a menu</nav>"), (4, "https://b.example/3", "<p>again"),
    ]


def test_main_text(spark):
    pages = spark.createDataFrame([(*p, "old") for p in made_up_pages()], "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    story = "Fish & chips cost 5 €. A bold claim here"
    assert found == [(1, f"One {story}"), (2, story), (3, "Short."), (4, story), (4, "again"), (5, ""), (6, ""), (7, "plain < text"), (8, "")]
    assert extract_text(pages.limit(0)).collect() == []


def test_main_text_has_all_parts_of_the_article():
    lead, body, menu = "Lead. " * 40, "Body. " * 200, "<div class=links>" + "<a href='/x'>Elsewhere</a> " * 20 + "</div>"
    whole = " ".join(f"Heading {lead}{body}".split())
    for story in (
        f"<div class=story><h1>Heading</h1>\n<div class=lead>{lead}</div>\n<div class=body>{body}</div></div>",
        f"<div class=story><h1>Heading</h1><div class=lead>{lead}</div><div class=outer><div class=body>{body}</div></div></div>",
        f"<div class=story><h1>Heading</h1><p>{lead}</p><ul><li>{body}</ul></div>",
        f"<article><header><h1>Heading</h1></header><p>{lead}</p><div>{body}</div></article>",
        f"<div class=title><h1>Heading</h1></div><div class=story><p>{lead}</p><blockquote>{body}</blockquote></div>",
    ):
        assert Page(f"<html><body>\n<nav>Home</nav>\n{story}\n</body></html>").text(None) == whole
        assert Page(f"<nav>Home</nav>{story}").text(None) == whole
    assert Page(f"<html><body>{menu}<div class=story><h1>Heading</h1><div>{lead}</div><div>{body}</div></div>Us</body></html>").text(None) == whole


def test_names_of_wrappers_do_not_hide_the_article():
    text = " ".join(["Words of the article."] * 30)
    more = "<div class='sidebar-left'>Aside</div><div class='site-footer'>Us</div><div id='cookie-note'>We bake</div>"
    for tag in ("div class='content has-sidebar'", "div id='page' class='no-banner'", "article class='post category-social'", "div class=widget", "div class='footer-visible'", "form id=all"):
        for inner in (f"<p>{text}</p>{more}", f"<div class='post-header'>Words of the article.</div><div>{text[22:]}</div>{more}"):
            assert Page(f"<html><body><{tag}>{inner}</{tag.split()[0]}></body></html>").text(None) == text
    posts = "".join(f"<article class='post category-social'>{text}</article>" for _ in range(3))
    assert Page(f"<html><body>{posts}<div class='post-comments'>{text * 9}</div></body></html>").text(None) == " ".join([text] * 3)


NOTICES = """sidebar cookie-notice advert newsletter reader-comments user-comments commentlist fb-comments discussion gdpr-notice privacy-notice legal-notice
cookiebar topnav subnav primary-menu google-ad advertising global-footer siteFooter""".split()


@pytest.mark.parametrize("name", NOTICES)
def test_boxes_longer_than_the_article_are_left_out(name):
    text, more = " ".join(["Words of the article."] * 20), "Not a word of the article. " * 60
    box = f"<div class='{name}'><p>{more}</p></div>"
    for page in (
        f"<article><p>{text}</p>{box}</article>", f"<article><p>{text}</p></article>{box}", f"<div class=story><p>{text}</p>{box}</div>", f"{box}<div class=story><p>{text}</p></div>",
        f"<main><div><p>{text}</p></div></main>{box}", f"<div class=page>{box}<div class=content><p>{text}</p></div></div>", f"<div class=layout><section>{box}</section><section><p>{text}</p></section></div>",
        f"<form><div class=story><p>{text}</p></div>{box}</form>",
    ):
        assert Page(f"<html><body><nav>Home</nav>{page}</body></html>").text(None) == text


def test_heading_in_the_header_of_main():
    assert Page("<body><header><h1>Site</h1></header><main><header><h1>Heading</h1></header><p>Text of the article.</p></main>").text(None) == "Heading Text of the article."


@pytest.mark.parametrize("part", ["<div class='a ", '<p title="', "<b ", "<script ", "</", "<!", "<a '\"", "<div><p class=x ", "<div class='a' title='<"])
def test_broken_markup_takes_no_longer_than_text(part):
    start = time.process_time()
    Page(part * (1_000_000 // len(part))).text(None)
    assert time.process_time() - start < 30


def test_very_long_page(spark):
    text = " ".join(f"Word {n}." for n in range(200_000))
    pages = spark.createDataFrame([(1, "http://a", f"<nav>x</nav><div title='a > b <i>'>{text}</div>")], "page_id long, url string, html string")
    assert extract_text(pages).first().text == text


def test_archives_round_trip(spark):
    same = "ä" * 60
    rows = [*made_up_pages(), (20, "http://x/ y\n", same), (12, "http://y", same), (12, "http://y", same), (None, None, same), (30, None, "short"), (31, None, "short"), (40, None, "z" * 17_000_000)]
    path = output_path(spark, "archives")
    write_archives(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int").repartition(3), path)
    found = read_archives(spark, path, keep_payload=True).collect()
    expected = []
    for i, _, text in rows:
        data = (text or "").encode()
        revisit = text == same and i != 12
        expected.append((None if i is None else str(i), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", "12" if revisit else None, b"" if revisit else data))
    assert sorted([(r[0], *r[2:6], bytes(r.payload)) for r in found], key=str) == sorted(expected, key=str)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect()
    assert sum(gzip.decompress(f.content).count(b"WARC/1.1\r\n") for f in files) == len(rows)


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 10)
    monkeypatch.setattr(warc, "FILE_BYTES", 10_000)
    pages = [(k, "http://a", str(k) * size) for k, size in enumerate([5] * 25 + [3000] * 5 + [1500] * 4)]
    path = output_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect()
    sizes = [[int(r.http[0]["content-length"]) for r in read_records([f.content])] for f in files]
    assert all(len(s) <= 10 and sum(s) <= 10_000 for s in sizes)
    assert sorted(sum(sizes, [])) == sorted(len(p[2]) for p in pages)


def test_archives_of_no_pages(spark):
    path = output_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).collect() == []


def test_reader_takes_any_chunks_and_finds_damage():
    digest = lambda b: hashlib.sha256(b).hexdigest()
    good = b"".join(page_record(str(k), "http://a", b"x" * k, digest(b"x" * k), None, "2020-01-01T00:00:00Z") for k in range(5))
    for size in (1, 7, 10_000):
        assert [len(r.http[1]) for r in read_records(good[k : k + size] for k in range(0, len(good), size))] == [*range(5)]
    with pytest.raises(ValueError, match="ends within"):
        [*read_records([good[:-3]])]
    with pytest.raises(ValueError, match="payload-digest"):
        [*read_records([page_record("1", None, b"abc", digest(b"abd"), None, "2020-01-01T00:00:00Z")])]


def test_urls_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # many false positives, so several levels
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "com", "/de/")]
    hosts = [f"h{k}.{d}" for k in range(150) for d in ("a.net", "b.com", "org")]
    urls = [f"http://{h.upper()}{p}" for h in hosts for p in ("", "/en/x?/de/", "/de/#a", "?q=/")] + [None, "", "no/host", "x://", "http://net/"]
    blocked = {h for k, h in enumerate(hosts) if k % 3 == 0} | {"b.com", "unseen.org"}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in judge_urls(pages, rules, spark.createDataFrame([(h,) for h in [*blocked, None]], "host string")).collect()}
    for k, url in enumerate(urls):
        rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
        host, path = rest.split("/")[0].lower(), rest[len(rest.split("/")[0]) :]
        fits = [(len(d + p), d + p, v) for v, d, p in rules if ("." + host).endswith("." + d) and path.startswith(p)]
        above = {host.split(".", n)[-1] for n in range(host.count(".") + 1)}
        expected = max(fits)[1:] if fits else (None, "block" if above & blocked else "allow")
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, *expected)
    assert judge_urls(pages.where(F.lit(False)), rules, pages.select(F.lit("a").alias("host"))).collect() == []
