from __future__ import annotations

import time

import pytest

from cohortlens.llm.htmltext import extract_text, page_text, visible_text

CASES = {
    "<p>One<p>two <b>bold</b>er<div>three</div>four": "One\n\ntwo bolder\n\nthree\nfour",
    "<title>no</title><body>a<!-- x --><script>if (a<b) '</p>'</script>b<span hidden>c</span><i style='display: none'>d</i>": "ab",
    "x<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>y": "x\n\n- a\n- b\n  3. c\n  4. d\n\ny",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b</td><td>22</td></table>": "name       n\nlong name  1\nb          22",
    "<pre>  a\n    b</pre>c": "  a\n    b\n\nc",
    "1 &lt; 2 &amp; 3 < 4 <br>next": "1 < 2 & 3 < 4\nnext",
    "a <b": "a <b",
    "so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>.": "so x=2.",
    "<svg><defs/><title>t</title><defs><text>no</text></defs><path d='M0'/><text>Jan</text><text>Feb</text></svg> sales": "Jan Feb sales",
    "Note<textarea>a &amp; b\n  <i></textarea>end": "Note\na & b\n  <i>\nend",
    "Size<select><option>S<option selected>M<option>L</select>fits": "Size M fits",
    "<select><option disabled>pick<option>S<option>L</select>": "S",
    "<select multiple><option>S<option>L</select>": "S\nL",
    "<table><tr><th colspan=2>A title<th>n<tr><td>a<td>bcdefg<td>1<tr><td colspan=3>all</table>": "A title    n\na  bcdefg  1\nall",
    "<table><tr><td colspan=2>far too wide a title<td>n<tr><td>a<td>b<td>1</table>": "far too wide a title  n\na  b  1",
    "a<dialog>no</dialog><dialog open>yes</dialog>": "a\nyes",
    "<details><summary>more</summary>no<p>no</details><details open><summary>x</summary>y</details>": "more\nx\ny",
    'text <img alt="a > b"> on <a title="cut off': "text on",
    "it's <a title='x'y\">fine</a>": "it's fine",
    "</p></div>": "",
    None: "",
}


@pytest.mark.parametrize("source", CASES)
def test_layout(source):
    assert page_text(source) == CASES[source]


def test_pages_cut_off_inside_a_tag_take_no_longer():
    """Made-up tags with very many attributes, quoted in every way, and no end."""
    for attribute in (' a="b"', " a='b'", ' a=b"', " a='b\"", ' "', " <a '"):
        start = time.perf_counter()
        assert page_text("text<a x=1" + attribute * 1000).startswith("text")
        assert time.perf_counter() - start < 0.1


def test_deep_nesting_and_odd_rows(spark):
    rows = [(1, "<div>" * 5000 + "deep" + "</div>" * 5000, 0), (None, None, 0), (2, "", 0), (2, "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    assert sorted(((r.id or 0), r.text) for r in extract_text(pages).collect()) == [(0, ""), (1, "deep"), (2, ""), (2, "")]
    assert extract_text(pages.limit(0)).collect() == []


def test_corpus_pages_show_all_paragraphs_and_no_markup(spark, small_dir):
    import re
    import html

    sources = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    for r in visible_text(spark, small_dir).collect():
        squashed = "".join(r.text.split())
        assert "track(" not in r.text and "<p>" not in r.text
        for p in re.findall(r"<p>([^<>]+)</p>", sources[r.page_id]):
            assert "".join(html.unescape(p).split()) in squashed
