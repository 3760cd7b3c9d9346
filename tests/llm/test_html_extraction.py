"""Main text of small made-up pages: what goes, what stays, and odd markup."""

import pytest

from lakeline.llm.html_extraction import main_text, main_texts

FIRST = "The river rose in the night, and by morning the lower fields, which nobody had fenced, lay under water."
SECOND = "Nobody was hurt, said the mayor, but the road to the mill, the only one on that side, stays closed."
ARTICLE = f"<h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"High water {FIRST} {SECOND}"


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "ad-free", "with-menu", "notice-board", "social-science", "widget"])
def test_container_names_do_not_cost_the_article(name):
    assert main_text(f'<body><div class="post {name}">{ARTICLE}</div></body>') == TEXT
    assert main_text(f'<body><article id="{name}">{ARTICLE}</article></body>') == TEXT


@pytest.mark.parametrize("name", ["comments", "comment-list", "cookieNotice", "ad", "sidebar left", "related-posts", "share_buttons"])
def test_marked_surroundings_go(name):
    aside = f'<div class="{name}"><p>{"Well written, thank you, and do go on, please. " * 9}</p></div>'
    assert main_text(f"<body><div>{ARTICLE}</div>{aside}</body>") == TEXT
    assert main_text(f"<body><main>{ARTICLE}{aside}</main></body>") == TEXT


def test_text_straight_in_containers():
    page = f"<body><div>Home | News | About</div><div>{FIRST}<br>{SECOND}</div><div>© 2024 Mill Gazette. All rights reserved.</div></body>"
    assert main_text(page) == f"{FIRST} {SECOND}"
    assert main_text(f"<body><div>Home</div>{ARTICLE}<div>© 2024 Mill Gazette</div></body>") == TEXT


def test_links_in_main_go_and_links_in_sentences_stay():
    menu = "<div><a href=a>News</a> <a href=b>Sport</a> <a href=c>Weather</a> <a href=d>Contact</a></div>"
    page = f"<main>{menu}<h1>High water</h1><p>{FIRST}</p><p><a href=x>{SECOND}</a></p>{menu}</main>"
    assert main_text(page) == TEXT


def test_sections_and_formulas_stay_whole():
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>"
    page = f"<body><nav>Menu</nav><article><section><p>{FIRST}</p></section><section><p>{SECOND} So {formula}.</p></section></article></body>"
    assert main_text(page) == f"{FIRST} {SECOND} So x=2."


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (None, "u", "<p>x", "b"), (2, "u", "", None), (2, "u", "", None), (3, "u", "<" * 50_000, "c"), (4, "u", "<div>" * 20_000 + "deep", "c"),
            (5, "u", f"<p>{'Long, longer, longest. ' * 40_000}", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text[:20], r.n_chars) for r in main_texts(pages).collect()]
    assert got[:4] == [(1, "", 0), (None, "x", 1), (2, "", 0), (2, "", 0)]
    assert got[5:] == [(4, "deep", 4), (5, "Long, longer, longes", 23 * 40_000 - 1)]
    assert main_texts(pages.limit(0)).count() == 0
