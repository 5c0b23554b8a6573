"""Test rendering on synthetic pages, many deliberately malformed, and on sample data against Python's HTML parser."""

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstbell.llm import jobs
from firstbell.llm.html_extraction import extract_text, render
from tests.llm.support import assert_columns_unchanged, table, add_conflicting_columns
from tests.support import load, to_records

CASES = {
    "blocks": (
        "<h1>Title</h1><div>one</div><div> two\n words </div><p>last",
        "Title\n\none\ntwo words\n\nlast",
    ),
    "inline": (
        "un<b>break</b>able <i> a </i> b&nbsp;&amp;&#233;&bogus; 1 < 2",
        "unbreakable a b\xa0&é&bogus; 1 < 2",
    ),
    "breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraph ends": (
        "<p hidden>a<p>b<p hidden><b>c<div>d</div>e</p>f",
        "b\n\nd\ne\n\nf",
    ),
    "implied head end": ("<head><title>t</title><meta charset=x>shown", "shown"),
    "misnested inline": ("<b><p>one</b> line</p></i></div>next", "one line\n\nnext"),
    "heading ends": ("<h1>a</h2>b<h3 hidden>c<h4>d", "a\n\nb\n\nd"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li hidden>x<li value=20>e</ol><li><li><p>f</ul>g",
        "* a\n  9. b\n     c\n  10. d\n  20. e\n\n* f\n\ng",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "indents": (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said",
        "term\n  meaning\nnext\n\n  said",
    ),
    "preformatted": (
        "<pre>\r\n if  x:\n\n  <b>y</b></pre>a   b",
        " if  x:\n\n  y\n\na b",
    ),
    "table": (
        "<table>stray<caption>Stock<tr><th>Item<th align=right>Count<tbody><td>Crème<td style='text-align:right'>7"
        "<tr><td>茶<br>green<td align=center>1</table>after",
        "stray\nStock\nItem   Count\nCrème      7\n茶       1\ngreen\n\nafter",
    ),
    "spanning cells": (
        "<table><tr><td rowspan=2>tall<td colspan=2>very wide<td>z<tr><td>a<td>b<td>c<tr><td><td>d</table>",
        "tall  very wide  z\n      a  b       c\n      d",
    ),
    "nested table": (
        "<table><td>out<td><table><td>a<td>b<tr><td>cc<td>d</table><td>end",
        "out  a   b  end\n     cc  d",
    ),
    "cells without a table": ("<tr><td>a</td><td>b</td>", "ab"),
    "scripts and comments": (
        "a<script>'</p><!--'</SCRIPT >b<!-- <p>x --><!-->c<style>p{}</style><?php x ?><template><p>t</template>d",
        "abcd",
    ),
    "hidden by attributes": (
        "<p style='color:red; DISPLAY: none'>x</p><span aria-hidden=true title='>'>a</span><dialog>x</dialog>"
        "<details><summary>b</summary>x</details><details open>c</details><i style=opacity:0>x</i>",
        "a\nb\nc",
    ),
    "inheritance": (
        "a<b style='visibility:hidden'>x<i>x</i><i style='visibility:visible'>b</i></b>",
        "a b",
    ),
    "style sheets": (
        "<i class='k ad'>x</i><i class=ad id=keep>a</i><i class=ad style='display:block'>b</i><u>c</u><s>d</s>"
        "<style>#keep{display:inline} .ad, q s{display:none} @media print{u{display:none}} /* s{display:none} */",
        "a\nb\ncd",
    ),
    "graphics": (
        "<svg><title>x</title><defs/><style/><text>a</text></svg><video>x</video>b",
        "ab",
    ),
    "cut off": ("a<p>b<a href='x", "a\n\nb"),
}


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    html, expected = CASES[case]
    assert render(html)[1] == expected


TAGS = "p div b li ul ol table tr td th tbody caption br pre h1 dd a select option svg".split()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{tag}>" for tag in TAGS),
                *(f"</{tag}>" for tag in TAGS),
                "<td colspan=3>",
            ]
        )
    )
)
def test_random_tag_sequences_do_not_drop_or_duplicate_words(tags):
    words = [f"w{i}" for i in range(len(tags))]
    text = render("".join(f"{tag} {word} " for tag, word in zip(tags, words)))[1]
    assert sorted(word for word in text.split() if word.startswith("w")) == sorted(
        words
    )


class VisibleTextParser(HTMLParser):
    text, in_head = "", False

    def handle_starttag(self, tag, attributes):
        self.in_head = tag in ("script", "style", "title")

    def handle_data(self, data):
        self.text += "" if self.in_head else data


def test_sample_preserves_visible_characters_in_order(spark, data_dir):
    html_by_page_id = {row["page_id"]: row["html"] for row in load(data_dir, "pages")}
    rows = to_records(jobs.html_text(spark, data_dir))
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        parser = VisibleTextParser()
        parser.feed(html_by_page_id[row["page_id"]])
        parser.close()
        assert "".join(row["text"].replace("*", "").split()) == "".join(
            parser.text.replace("*", "").split()
        )


def test_edge_case_rows(spark):
    cases = [
        (None, "<title> A &amp;\nB </title>x", "A & B", "x"),
        (1, None, None, ""),
        (2, "", None, ""),
        (2, "", None, ""),
        (3, "<p><table><td>" + "<div><b>" * 50_000 + "deep", None, "deep"),
        (4, "<p>word" * 100_000, None, "\n\n".join(["word"] * 100_000)),
        (5, f"&#{'9' * 5000};" + "<a " * 100_000, None, "\N{REPLACEMENT CHARACTER}"),
        (6, "<table><td colspan=999999999 rowspan=-1>a<td colspan=x>b", None, "a  b"),
    ]
    pages_df = table(spark, "page_id long, html string", cases)
    result = to_records(
        extract_text(add_conflicting_columns(pages_df, "text", "title"))
    )
    assert [
        (row["page_id"], row["html"], row["title"], row["text"]) for row in result
    ] == cases
    assert_columns_unchanged(result)
    assert to_records(extract_text(pages_df.limit(0))) == []
