"""Tests for HTML-to-text rendering against hand-written expected output."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pith.llm.html_text import extract_text, render_html
from tests.helpers import multiset, frame, rows
from tests.llm.helpers import preserves_clashing_columns, with_clashing_columns

CASES = {
    "white space": (" a \n <b> b</b>c&nbsp;&nbsp;&amp;&#233; ", "a bc  &é"),
    "blocks": ("<h1>T</h1>a<div>b</div><div><p>c</p></div>d", "T\n\na\nb\n\nc\n\nd"),
    "breaks": ("a<br>b<br/><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "head": (
        '<title>t</title><style>p{}</style><script>a="</p>"</script><!-- c -->x',
        "x",
    ),
    "hidden": (
        '<i hidden>a</i><i style="DISPLAY: none">b</i><template>c</template>d',
        "d",
    ),
    "visibility": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>',
        "b",
    ),
    "style rules": (
        "<style>/* .c{display:none} */.a,#b{display:none}@media print{.c{display:none}}</style>"
        '<p class="x a">1<p id=b>2<p class=c>3',
        "3",
    ),
    "display": (
        'a<span style="display:block">b</span><p style="display:inline">c</p>d',
        "a\nb\ncd",
    ),
    "details": (
        "<details><summary>s</summary>a</details><details open>b</details>",
        "s\nb",
    ),
    "misnesting": ("<b><p>a</b>b</p>c</i></div>", "ab\n\nc"),
    "preformatted": ("a<pre>\n  b  c\n\n d</pre>e", "a\n\n  b  c\n\n d\n\ne"),
    "lists": (
        "<ol start=9><li>a<br>b<li>c<ul><li>d<li hidden>x<li>e</ul><li value=2>f</ol>g",
        "9. a\n   b\n10. c\n    - d\n    - e\n2. f\n\ng",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "table": (
        "<table><caption>C<thead><tr><th>name<th>n<tbody><tr><td>a<td>10<tr><td><td>2</table>",
        "C\nname  n\na     10\n      2",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "a  wide cell  z\n   b  c       d",
    ),
    "cell lines": (
        "<table><td>a<br>bbb<td>c<tr><td>日本<td>d",
        "a     c\nbbb\n日本  d",
    ),
    "nested table": (
        "<table>x<td><table><td>a<tr><td>b</table><td>c</table>",
        "x\na  c\nb",
    ),
    "stray cells": ("<td>a</td><tr>b", "ab"),
    "huge reference": ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A�"),
}


@pytest.mark.parametrize("html, text", CASES.values(), ids=CASES)
def test_renders_expected_text(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>"])
def test_preserves_text_in_deeply_nested_html(opening):
    assert render_html(f"{opening}word " * 2000).count("word") == 2000


TAGS = "a b br caption dd div h1 li ol p pre table tbody td th tr ul".split()


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *"§§§§§§"]
        )
    )
)
def test_preserves_text_in_malformed_html(tokens):
    assert render_html("".join(tokens)).count("§") == tokens.count("§")


def test_extract_text_handles_edge_cases(spark):
    pages = [(1, None), (1, None), (None, "<p>a"), (2, ""), (3, "<li>x" * 50_000)]
    result = extract_text(
        with_clashing_columns(frame(spark, pages, "page_id long, html string"))
    )
    expected = multiset(
        (1, ""), (1, ""), (None, "a"), (2, ""), (3, "\n".join(["- x"] * 50_000))
    )
    assert rows(result.select("page_id", "text")) == expected
    assert preserves_clashing_columns(result.drop("text"))
    assert extract_text(frame(spark, [], "html string, text string")).collect() == []
