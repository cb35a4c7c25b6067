"""Markup that pages get wrong, and text inside formulas."""

from __future__ import annotations

import pytest

from castlake.llm.html_text import Tree, read_page


@pytest.mark.parametrize("html, lines", [
    ('<p>one <a href="x"">two</a> three "four"</p>', ['one two three "four"']),
    ("<p title=Bob's>five</p><p>it's</p>", ["five", "it's"]),
    ('<p title="a > b" class = \'c > d\'>six</p>', ["six"]),
    ('<p title="never closed>lost</p>', []),
    ("<p>x = <math><mi>y</mi><mo>+</mo><mn>1</mn></math></p>", ["x = y+1"]),
    ("<p a=b=\"c\" d==>seven</p>" + "<p x='" * 3, ["seven"]),
])
def test_quotes_open_a_value_only_after_an_equals_sign(html, lines):
    tree = Tree([], [], [], [])
    read_page(tree, 0, html)
    assert [text for _, _, text in tree.texts] == lines
