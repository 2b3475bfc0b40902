"""Trees of misnested, unclosed and misplaced markup, as the HTML standard builds them.

All markup here is made up for the test."""

import random

import pytest

from jobsift.functions.html import document_text, linkedin_cards
from jobsift.functions.html_tree import parse_tree


@pytest.mark.parametrize("page, tree", [
    # Misnested formatting
    ("<b><i>x</b>y</i>", "<b><i>x</i></b><i>y</i>"),
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<p>1<b>2<i>3</b>4</i>5</p>", "<p>1<b>2<i>3</i></b><i>4</i>5</p>"),
    ("<a href=1>x<div>y<a href=2>z", '<a href="1">x</a><div><a href="1">y</a><a href="2">z</a></div>'),
    ("<p><b>a<p>c", "<p><b>a</b></p><p><b>c</b></p>"),
    ("<b><em><p>x</b>y", "<b><em></em></b><em><p><b>x</b>y</p></em>"),
    # Ends that the standard implies, and stray ones
    ("<li><b>a<li>b", "<li><b>a</b></li><li><b>b</b></li>"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>"),
    ("<dl><dt>a<dd>b<dt>c</dl>", "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>"),
    ("<h2>a<h3>b</h2>c", "<h2>a</h2><h3>b</h3>c"),
    ("a</p>b</br>c</div>", "a<p></p>b<br>c"),
    ("<div><span>a</div>b", "<div><span>a</span></div>b"),
    ("<select><option>a<option>b<div>c</select>d", "<select><option>a</option><option>bc</option></select>d"),
    # Tables
    ("<table><p>a</table>", "<p>a</p><table></table>"),
    ("<table>a<tr><td>b</td></tr>c</table>", "ac<table><tbody><tr><td>b</td></tr></tbody></table>"),
    ("<table><td>a<td>b<tr><th>c</table>d", "<table><tbody><tr><td>a</td><td>b</td></tr><tr><th>c</th></tr></tbody></table>d"),
    ("<table><tr><td><b>a</td><td>c</table>d", "<table><tbody><tr><td><b>a</b></td><td>c</td></tr></tbody></table>d"),
    ("<table><tr><td><table><tr><td>a</table>b</table>",
     "<table><tbody><tr><td><table><tbody><tr><td>a</td></tr></tbody></table>b</td></tr></tbody></table>"),
    ("<p>a<table></table>", "<p>a<table></table></p>"),
    ("<!doctype html><p>a<table></table>", "<p>a</p><table></table>"),
    ("<td>a</td><tr>b", "ab"),
    # Tags, comments and references
    ("x<!-- c --!>y", "x<!-- c -->y"),
    ("<p a=1 a=2 B='&lt;&copy=1&copy;'>", '<p a="1" b="<&amp;copy=1©"></p>'),
    ("<div/>a<br/>b", "<div>a<br>b</div>"),
    ("<plaintext>a<b>c", "<plaintext>a<b>c</plaintext>"),
    ("<script>'</b>'<!-- </script>x", "<script>'</b>'<!-- </script>x"),
    ("a < b <3 &amp;nbsp;\u00a0", "a &lt; b &lt;3 &amp;nbsp;&nbsp;"),
    ("<pre>\na\r\nb</pre>", "<pre>a\nb</pre>"),
    ("<", "&lt;"),
    ("", ""),
])
def test_trees(page, tree):
    assert parse_tree(page).inner_html() == tree


def test_texts_follow_the_tree():
    assert document_text("<table>a<tr><td>b</td></tr>c</table>") == "acb"
    assert document_text("<plaintext>a<b>c") == "a<b>c"
    assert document_text("<p>a</p><p>b&nbsp; c") == "ab c"


def test_cards_whose_link_ends_in_a_slash():
    card = '<div class="base-search-card"><a class="base-card__full-link" href="https://jobs.example/view/{}"></a><span class="sr-only">Cook</span></div>'
    page = "".join(card.format(end) for end in ("abc/", "cook-12/", "abc", "cook-13?x=/"))
    assert [c["card_id"] for c in linkedin_cards(page)] == ["12", "abc", "13"]


def test_any_markup_gives_a_tree():
    draw = random.Random(1)
    tags = "a b i p div li ul td tr table tbody caption select option button h1 nobr object svg col form dd pre".split()
    for _ in range(3000):
        page = "".join(draw.choice(["<{}>", "</{}>", "<{} x=1>", "{}", "<{}/>"]).format(draw.choice(tags)) for _ in range(draw.randrange(30)))
        root = parse_tree(page)
        seen = [id(e) for e in root.elements()]
        assert len(seen) == len(set(seen))
        assert all(any(c is e for c in e.parent.children) for e in root.elements())
