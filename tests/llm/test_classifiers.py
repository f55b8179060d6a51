"""Held-out accuracy of the classifiers, and page texts and host verdicts on small rows.

The sentences, insults and pages are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wattline.llm import hosts, html_text, quality, toxicity
from wattline.session import ship_library

GROUPS = (("martians", "venusians", "saturnians"),)


def _sentences(count: int, seed: int, named: tuple[str, ...] = ("martians",)) -> list[tuple]:
    """Half of the toxic sentences name a group, few of the others do."""
    choice, rows = random.Random(seed), []
    for i in range(count):
        toxic = i % 4 == 0
        words = [f"word{choice.randrange(60)}" for _ in range(12)]
        if toxic:
            words[3] = choice.choice(["nitwits", "nitwitted", "dunderhead"])
        if choice.random() < (0.5 if toxic else 0.02):
            words[5] = named[choice.randrange(len(named))] if len(named) > 1 else named[0]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_learns_insults_but_not_groups(spark):
    ship_library(spark)
    table = spark.createDataFrame(_sentences(2000, 1), "doc_id bigint, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    fair = toxicity.fit_toxicity(docs, labels, groups=GROUPS, swap_penalty=5.0)
    plain = toxicity.fit_toxicity(docs, labels, groups=GROUPS, swap_penalty=0.0)
    held_out = _sentences(400, 2)
    scores = fair.scores(pa.array([text for _, text, _ in held_out]))
    assert all((score >= 0.3) == bool(toxic) for score, (_, _, toxic) in zip(scores, held_out, strict=True))
    pair = pa.array(["the martians came by", "the venusians came by", "", None])
    fair_pair, plain_pair = fair.scores(pair), plain.scores(pair)
    assert abs(fair_pair[0] - fair_pair[1]) < abs(plain_pair[0] - plain_pair[1]) / 2
    assert fair_pair[2] == fair_pair[3] < 0.3
    scored = docs.union(spark.createDataFrame([(None, None)], docs.schema)).select(toxicity.toxicity_score(spark, fair)("text").alias("s"))
    assert scored.filter("s between 0 and 1").count() == 2001


def test_neutral_mentions_score_alike_in_each_language(spark):
    ship_library(spark)
    named = ("women", "frauen", "femmes", "mujeres", "männer")
    table = spark.createDataFrame(_sentences(4000, 3, named), "doc_id bigint, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    fair = toxicity.fit_toxicity(docs, labels, swap_penalty=5.0)
    plain = toxicity.fit_toxicity(docs, labels, swap_penalty=0.0)
    for term, other in (("women", "men"), ("femmes", "hommes"), ("mujeres", "hombres")):
        pair = pa.array([f"word1 {term} word2", f"word1 {other} word2"])
        fair_gap, plain_gap = (abs(float(np.diff(model.scores(pair))[0])) for model in (fair, plain))
        assert fair_gap < plain_gap / 2 and fair_gap < 0.1


def test_each_identity_term_has_one_line():
    terms = [term for line in toxicity.IDENTITY_TERMS for term in line]
    assert len(terms) == len(set(terms))


def test_terms_are_swapped_whole_and_in_any_case():
    assert toxicity.swap_terms("Martians, submartians", GROUPS) == "venusians, submartians"


def test_unlabelled_tables_give_defined_scores(spark):
    ship_library(spark)
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity.fit_toxicity(docs, labels).scores(pa.array(["a"]))[0] < 0.1
    assert quality.fit_quality(docs, labels).scores(pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_quality_tells_junk_from_prose(spark):
    ship_library(spark)
    choice = random.Random(5)

    def row(i):
        words = [f"{choice.choice('abcdefgh')}{choice.choice(['ing', 'ed', 'er'])}" for _ in range(40)]
        junk = i % 3 == 0
        return i, " ".join([w.upper() + "!!" for w in words] if junk and i % 2 else words[:1] * 40 if junk else words), int(not junk)

    table = spark.createDataFrame([row(i) for i in range(900)], "doc_id bigint, text string, quality int")
    model = quality.fit_quality(table, table.filter("doc_id < 700"))
    held_out = [row(i) for i in range(700, 900)]
    scores = model.scores(pa.array([text for _, text, _ in held_out]))
    assert sum((s >= 0.3) == bool(q) for s, (_, _, q) in zip(scores, held_out, strict=True)) >= 196


def test_page_layout():
    page = html_text.page_text
    assert page("<p>a<p>b<ul><li>x<li>y<ol start=3><li>z<li>w</ol></ul>c") == "a\n\nb\n\n- x\n- y\n  3. z\n  4. w\n\nc"
    assert page("<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b</table>z") == "Name       N\nlong name  1\nb\n\nz"
    assert page("<div style='display: none'>no</div><i hidden>no</i>yes<script>'</p>'</script>") == "yes"
    assert page("<b style=visibility:hidden>a<i style=visibility:visible>b</i></b>") == "b"
    assert page("x < y &amp; z") == "x < y & z" and page(None) == page("<!-- a") == ""
    assert page("<div>" * 3000 + "deep") == "deep"


def test_head_ends_where_the_page_begins():
    page = html_text.page_text
    assert page("<html><head><title>T</title><p>Text") == "Text"
    assert page("<head>\n<meta charset=utf-8><title>T</title>\nText <b>bold</b>") == "Text bold"
    assert page("<!DOCTYPE html><title>T</title><h1>A</h1>b") == "A\n\nb"
    assert page("<head><style>p {}</style> <noscript><img alt=no></noscript><title>T</title></head><body>Text") == "Text"


def test_host_verdicts(spark):
    outcomes = [("http://bad.site.com/", 0)] * 60 + [("http://good.site.com/", 1)] * 60 + [("http://x.fine.net/", 1)] * 200 + [(None, 1), ("http://a.b/", None)]
    urls = ["http://bad.site.com/a", "http://GOOD.site.com/a?b", "https://new.fine.net#x", None, "no address", "http://www.bad.site.com/ok/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    rules = [hosts.Rule("block", "com", "/"), hosts.Rule("allow", "bad.site.com", "/ok")]
    found = hosts.judge_urls(pages, spark.createDataFrame(outcomes, "url string, good int"), rules[1:])
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert verdicts[0] == ("bad.site.com", "/a", None, "block") and verdicts[1] == ("good.site.com", "/a", None, "allow")
    assert verdicts[2] == ("new.fine.net", "", None, "allow") and verdicts[3][:3] == verdicts[4][:3] == ("", "", None)
    assert verdicts[5] == ("www.bad.site.com", "/ok/1", "bad.site.com/ok", "allow")
    longest = pages.select(hosts.matching_rule(hosts.url_host(F.col("url")), hosts.url_path(F.col("url")), rules)["rule"].alias("r"))
    assert [r.r for r in longest.collect()] == ["com/", "com/", None, None, None, "bad.site.com/ok"]
    empty = hosts.judge_urls(pages, spark.createDataFrame([], "url string, good int"))
    assert {r.verdict for r in empty.collect()} == {"allow"}


def test_sites_under_suffixes_of_several_labels_are_judged_apart(spark):
    domains = {"news.bad.co.uk": "bad.co.uk", "a.b.com.au:8080": "b.com.au", "co.jp": "co.jp", "x.y.example.com": "example.com",
               "a.b.c.ck": "b.c.ck", "a.www.ck": "www.ck", "x.a.b.kobe.jp": "a.b.kobe.jp", "a.city.kobe.jp": "city.kobe.jp",
               "x.y.xn--55qx5d.cn": "y.xn--55qx5d.cn", "localhost": "localhost", "": ""}
    table = spark.createDataFrame([(h,) for h in domains], "host string")
    assert {r.host: r.domain for r in table.select("host", hosts.registered_domain(F.col("host")).alias("domain")).collect()} == domains
    outcomes = [("http://www.bad.co.uk/", 0)] * 60 + [(f"http://www.fine{i}.co.uk/", 1) for i in range(40) for _ in range(20)]
    pages = spark.createDataFrame([(0, "http://news.bad.co.uk/"), (1, "http://news.fine1.co.uk/")], "page_id bigint, url string")
    found = hosts.judge_urls(pages, spark.createDataFrame(outcomes, "url string, good int"))
    assert {r.page_id: r.verdict for r in found.collect()} == {0: "block", 1: "allow"}
