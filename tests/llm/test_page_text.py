"""Main texts of pages with habits of real sites.  The pages are made up for the test."""

import time

from pyspark.sql import functions as F

from starmart.llm import page_text

SENTENCE = "The river walks under the old stone bridge, and nobody counts the seven quiet lamps before rain."
BODY = f"<p>{SENTENCE}</p>" * 3
TEXT = " ".join([SENTENCE] * 3)
MENU = "<nav class='menu'><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
FOOTER = "<footer>© 2024 River News</footer>"

PAGES = {
    "classes of the whole page": (f"<body class='has-sidebar comments-open'>{MENU}<main>{BODY}</main>{FOOTER}", TEXT),
    "misleading wrapper": (f"<body class='home sidebar-right'>{MENU}<div class='header-image'><article>{BODY}</article></div>{FOOTER}", TEXT),
    "apostrophe in a bare attribute": (f"<article><p title=it's>{SENTENCE}</p>{BODY}<p>Don't walk there at night.</p></article>",
                                       f"{SENTENCE} {TEXT} Don't walk there at night."),
    "unclosed link": (f"<article><h1>The lamps</h1><p>See <a href='/x'>the bridge over the river at night.</p>{BODY}</article>",
                      f"The lamps See the bridge over the river at night. {TEXT}"),
    "list after a table": (f"<article>{BODY}<table><tr><td>Lamps</td><td>seven</td></tr></table><ul><li>the old bridge</li></ul>{BODY}</article>",
                           f"{TEXT} Lamps seven the old bridge {TEXT}"),
    "bar of links in a plain element": (f"<div><a href='/a'>Home</a> | <a href='/b'>News</a> | <a href='/c'>About us</a></div><article>{BODY}</article>{FOOTER}", TEXT),
    "nothing": (None, ""), "no tags": ("", ""),
}


def test_articles_are_whole(spark):
    rows = [(name, page) for name, (page, _) in PAGES.items()]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id string, html string").withColumns({c: F.lit(1) for c in ("url", "text", "n_chars")})
    found = page_text.page_texts(pages).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        assert (row.page_id, row.text, row.n_chars) == (row.page_id, PAGES[row.page_id][1], len(PAGES[row.page_id][1]))
    assert page_text.page_texts(pages.limit(0)).collect() == []


def test_stray_closing_tags_take_no_time():
    start = time.process_time()
    assert [block.text for block in page_text.leaf_blocks("<div>" * 20000 + "x" + "</p>" * 20000)] == ["x"]
    assert time.process_time() - start < 5
