"""Labelled pages: layouts common on the web, with their main text marked.

Each layout is composed from the parts below.  A part is (main text or not,
markup); every ``*`` in it becomes one block of words.
"""

from __future__ import annotations

import random

from tillwise.llm.html_extraction import page_blocks

MAIN_MARK = "✓"
BODY = ["<h1>*</h1>", "<h2>*</h2><p>*</p>", "<p>*</p>", "<p>*</p><p>*</p>", "<p>*<br>*</p>", "<blockquote>*</blockquote>",
        "<ul><li>*</li><li>*</li></ul>", "<figure><figcaption>*</figcaption></figure>", "<table><tr><td>*</td></tr></table>",
        "<div>*</div>", "<pre>*</pre>", "<section><h3>*</h3><p>*</p></section>", "<p><a>*</a></p>"]
HOLDERS = ["<article>{}</article>", "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>",
           "<div class='content'>{}</div>", "<div id='content'>{}</div>", "<div class='post entry'>{}</div>",
           "<div role='main'>{}</div>", "<div class='article body text'>{}</div>", "<div id='story'>{}</div>"]
MENUS = ["<nav><ul><li><a>*</a></li><li><a>*</a></li></ul></nav>", "<div class='menu'><a>*</a><p><a>*</a></p></div>",
         "<ul class='navigation nav navbar'><li><a>*</a></li></ul>", "<div class='breadcrumb breadcrumbs'><a>*</a></div>",
         "<div role='navigation'><a>*</a></div>"]
HEADS = ["<header><p>*</p></header>", "<div class='header masthead' id='header'><p>*</p></div>", "<div role='banner'>*</div>"]
ASIDES = ["<div class='ad'>*</div>", "<div class='ads advert advertisement'><p>*</p></div>", "<aside><p>*</p></aside>",
          "<div class='sidebar side' id='sidebar'><h3>*</h3><p>*</p></div>", "<div class='sponsored promo banner'>*</div>",
          "<div class='notice alert'>*</div>", "<div class='cookie cookies consent gdpr'><p>*</p></div>",
          "<div class='newsletter subscribe signup'><p>*</p></div>", "<div class='related recommended more'><a>*</a></div>",
          "<div class='share social'><a>*</a></div>", "<form><p>*</p><label>*</label><button>*</button></form>",
          "<div class='popup modal overlay'>*</div>", "<div role='complementary'>*</div>", "<div class='widget'>*</div>",
          "<p class='ad'>*</p>", "<ul><li class='advert'>*</li></ul>", "<div class='advert'>*</div>", "<p class='notice alert'>*</p>",
          "<p class='ads advertisement sponsored'>*</p>", "<p class='related share'>*</p>", "<aside class='sidebar'>*</aside>"]
COMMENTS = ["<section class='comments' id='comments'><h2>*</h2><div class='comment'><p>*</p></div><div class='comment'><p>*</p></div></section>",
            "<div id='comments'><article class='comment'><p>*</p></article></div>", "<ol class='commentlist'><li>*</li></ol>",
            "<div class='discussion replies reply responses'><p>*</p></div>", "<div class='reader comment'><p>*</p></div>"]
FEET = ["<footer>*</footer>", "<footer><p>*</p><a>*</a></footer>", "<div class='footer' id='footer'><p>*</p></div>",
        "<div class='copyright legal'>*</div>", "<div role='contentinfo'>*</div>"]


def _filled(markup: str, main: bool, rng: random.Random) -> str:
    parts = markup.split("*")
    words = lambda: " ".join("w" * rng.randint(2, 9) for _ in range(rng.choice((1, 3, 6, 12, 40, 90))))
    return "".join(part + (MAIN_MARK * main + words() + rng.choice(("", ".", ".")) if k < len(parts) - 1 else "")
                   for k, part in enumerate(parts))


def labelled_pages(pages: int = 400, seed: int = 7) -> list[list[tuple[tuple[str, ...], bool]]]:
    """Block features and labels of ``pages`` pages."""
    rng, result = random.Random(seed), []
    for _ in range(pages):
        pick = lambda kinds, most: [_filled(rng.choice(kinds), False, rng) for _ in range(rng.randint(0, most))]
        body = [_filled(rng.choice(BODY), True, rng) for _ in range(rng.randint(1, 8))]
        for extra in pick(ASIDES, 4) + pick(COMMENTS, 1) * (rng.random() < 0.3):
            body.insert(rng.randint(0, len(body)), extra)
        page = "".join([*pick(HEADS, 1), *pick(MENUS, 2), *pick(ASIDES, 2), rng.choice(HOLDERS).format("".join(body)),
                        *pick(ASIDES, 2), *pick(COMMENTS, 1), *pick(FEET, 2)])
        result.append([(features, MAIN_MARK in text) for text, features in page_blocks(f"<html><body>{page}</body></html>")])
    return result
