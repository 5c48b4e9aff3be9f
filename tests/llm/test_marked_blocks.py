"""Adverts and notices inside articles, odd attributes, and decoding against all labellings."""

from itertools import product

import pytest

from tillwise.llm.html_extraction import fit_field, page_blocks
from tillwise.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def field():
    return fit_field(labelled_pages())


@pytest.mark.parametrize("extra", [
    "<div class=ad>Buy now</div>", "<aside class=sidebar>Buy now</aside>", '<p class="notice">Buy now</p>',
    "<ul><li class='advert'>Buy now</li></ul>", "<div class='ad'><p>" + "Buy now " * 30 + ".</p></div>"])
def test_marked_blocks_inside_an_article_go(field, extra):
    one, two = ("word " * 40 + "end.", "text " * 40 + "end.")
    for holder in ("<article>%s</article>", "<div class='content'>%s</div>"):
        assert field.main_text(holder % f"<p>{one}</p>{extra}<p>{two}</p>") == f"{one} {two}"


def test_quotes_count_only_after_an_equals_sign(field):
    words = " ".join(["word"] * 30)
    for attribute in ("title=don't", "data-x '", 'title = "a > b"', "title='>'", 'title="', "=", "a=b=c"):
        assert field.main_text(f"<article><p {attribute}>{words}.</p><p>It's {words}</p></article>") == f"{words}. It's {words}"


def test_decoding_equals_the_best_labelling(field):
    for page in ("<nav><a>Home</a></nav><article><h1>Title</h1><p>A sentence.</p><div class=ad>Buy</div><p>Another one.</p></article><footer>End</footer>",
                 "<div>a</div><div class='comment'>b</div><p>c</p>", "one"):
        blocks = list(page_blocks(page))
        scores = [sum(field.features.get(x, 0.0) for x in features) for _, features in blocks]
        value = lambda labels: (sum(s for s, label in zip(scores, labels) if label)
                                + sum(field.change[a][b] for a, b in zip(labels, labels[1:])))
        best = max(product((0, 1), repeat=len(blocks)), key=value)
        assert field.main_text(page) == " ".join(text for (text, _), label in zip(blocks, best) if label)
