"""Labelled web pages to train the main-text model on.

The pages are invented: layouts that sites use, put together by a seeded draw from the parts below and
filled with meaningless words.  The class ``maintext`` marks the main text; it is no feature.
"""

from __future__ import annotations

import random

#: Elements that hold an article, and elements that stand around, before, inside or after it.
ARTICLES = (
    "article", "article class='post'", "main", "main id='content'", "div class='content'", "div class='article-body'",
    "div id='main-content'", "div class='entry-content'", "div class='post-content'", "section class='story'",
    "div class='text'", "div", "td class='content'",
)
MENUS = (
    "nav", "nav class='menu'", "div class='menu'", "div id='navigation'", "ul class='nav'", "div class='breadcrumbs'",
    "header", "div class='header'", "div class='topbar'", "aside", "aside class='sidebar'", "div class='sidebar'",
    "div class='related'", "section class='related-posts'", "div class='tags'", "div class='share social'",
)
NOTICES = (
    "div class='ad'", "div class='ads'", "div class='advert'", "div class='advertisement'", "aside class='promo'",
    "div class='sponsored'", "div class='banner'", "div class='cookie-notice'", "div id='cookie-banner'",
    "div class='notice'", "div class='alert'", "div class='newsletter'", "div class='popup modal'", "form",
    "form class='search'", "form class='subscribe'", "div class='sidebar'", "aside", "header",
)
COMMENTS = (
    "div class='comments'", "section id='comments'", "div class='comment-list'", "section class='responses'",
    "ol class='commentlist'", "div class='reader-comments'", "div class='discussion'",
)
FOOTERS = ("footer", "div class='footer'", "div id='footer'", "footer class='site-footer'", "div class='copyright'")

#: Elements around the whole page or its article, whose names speak of other parts.
WRAPPERS = (
    "div class='header-image'", "div class='has-sidebar'", "div class='sidebar-right page'", "div id='page'", "div class='comments-open'",
    "div class='site menu-open'", "div class='wrapper'", "div class='container with-footer'", "div class='ad-free'",
)

WORDS = "the of and a river stone light over under green walks seven old quiet when bread names it from house".split()


class _Writer:
    def __init__(self, seed: int):
        self._draw = random.Random(seed)

    def pick(self, choices: tuple[str, ...]) -> str:
        return self._draw.choice(choices)

    def chance(self, share: float) -> bool:
        return self._draw.random() < share

    def words(self, least: int, most: int) -> str:
        return " ".join(self._draw.choices(WORDS, k=self._draw.randint(least, most))).capitalize()

    def inside(self, element: str, content: str) -> str:
        return f"<{element}>{content}</{element.split()[0]}>"

    def menu(self) -> str:
        links = "".join(f"<li><a href='/x'>{self.words(1, 4)}</a></li>" for _ in range(self._draw.randint(2, 6)))
        return self.inside(self.pick(MENUS), f"<ul>{links}</ul>")

    def link_bar(self) -> str:
        mark = self.pick((" | ", " ", " - ", ""))
        links = mark.join(f"<a href='/x'>{self.words(1, 4)}</a>" for _ in range(self._draw.randint(2, 7)))
        return self.inside(self.pick(("div", "p", "div class='bar'", "td")), links)

    def rows(self) -> str:
        """A list or a table, as they stand in articles."""
        cells = [self.words(1, 20) + self.pick((".", "")) for _ in range(self._draw.randint(2, 5))]
        if self.chance(0.5):
            return self.inside(self.pick(("ul", "ol")), "".join(f"<li class='maintext'>{cell}</li>" for cell in cells))
        return self.inside("table", "".join(f"<tr><td class='maintext'>{cell}</td></tr>" for cell in cells))

    def notice(self) -> str:
        text = self.words(2, 40) + self.pick((".", "", "!"))
        return self.inside(self.pick(NOTICES), self.pick((text, f"<p>{text}</p>")))

    def comments(self) -> str:
        one = self.pick(("div class='comment'", "li", "article class='comment'", "p"))
        return self.inside(self.pick(COMMENTS), "".join(self.inside(one, f"<p>{self.words(2, 60)}.</p>") for _ in range(self._draw.randint(1, 5))))

    def article(self) -> str:
        parts = [f"<h1 class='maintext'>{self.words(2, 12)}</h1>"] if self.chance(0.8) else []
        for _ in range(self._draw.randint(1, 8)):
            element = self.pick(("p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"))
            text = self.words(1, 9) if self.chance(0.3) else self.words(10, 150)
            ending = self.pick((".", ".", ".", "", " |", "!!"))
            link = f" <a href='/y'>{self.words(1, 3)}</a>" if self.chance(0.15) else ""
            parts.append(f"<{element} class='maintext'>{text}{link}{ending}</{element}>")
            if self.chance(0.12):
                parts.append(self.rows())
            if self.chance(0.06):
                parts.append(self.notice())
        return self.inside(self.pick(ARTICLES), "".join(parts))

    def footer(self) -> str:
        return self.inside(self.pick(FOOTERS), f"{self.pick(('&copy; ', ''))}{self.words(1, 30)}{self.pick(('.', ''))}")

    def page(self) -> str:
        before = [part() for part in (self.menu, self.notice, self.menu) if self.chance(0.6)]
        after = [part() for part in (self.comments, self.menu, self.notice) if self.chance(0.5)]
        if self.chance(0.2):
            before.append(self.link_bar())
        article = self.article()
        if self.chance(0.35):
            article = self.inside(self.pick(WRAPPERS), article)
        whole = "".join((*before, article, *after, self.footer() if self.chance(0.85) else ""))
        return self.inside(self.pick(WRAPPERS), whole) if self.chance(0.35) else whole


def labelled_pages(count: int = 400) -> list[str]:
    return [_Writer(seed).page() for seed in range(count)]
