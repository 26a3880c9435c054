"""Labelled web pages made up to train the extraction of main text.

Pages are put together at random from the parts that sites are built of, in the ways sites
mark them up.  Elements of the article carry ``data-article="yes"``, and what is
embedded in it without belonging to it, ``data-article="no"``.  All words are made up.
"""

from __future__ import annotations

from random import Random

YES, NO = ' data-article="yes"', ' data-article="no"'


class PageMaker:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def maybe(self, chance: float, part: str) -> str:
        return part if self.random.random() < chance else ""

    def pick(self, *options: str) -> str:
        return self.random.choice(options)

    def words(self, least: int, most: int) -> str:
        length = int(least * (most / least) ** self.random.random())
        if self.random.random() < 0.1:  # texts may repeat themselves, with any signs
            return " ".join([self.pick("Karen", "tulo.", "mi,", "LOS!!", "ren###")] * length)
        return " ".join("".join(self.pick("ka", "lo", "mi", "ren", "tu", "s") for _ in range(self.random.randint(1, 4))) for _ in range(length))

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(1, 25).capitalize() + "." for _ in range(self.random.randint(least, most)))

    def links(self, least: int, most: int) -> str:
        some = [f'<a href="/{self.words(1, 1)}">{self.words(1, 6)}</a>' for _ in range(self.random.randint(least, most))]
        return self.pick("<ul>" + "".join(f"<li>{a}</li>" for a in some) + "</ul>", " ".join(some), " | ".join(some))

    def box(self, tags: tuple[str, ...], names: tuple[str, ...], inner: str, label: str = "") -> str:
        """An element named by its tag, or a ``div`` or ``section`` named by its class or id."""
        if tags and self.random.random() < 0.5:
            tag, name = self.pick(*tags), self.maybe(0.5, f' class="{self.pick(*names)}"')
        else:
            tag, name = self.pick("div", "div", "section"), f' {self.pick("class", "id")}="{self.pick(*names)}"'
        return f"<{tag}{name}{label}>{inner}</{tag}>"

    def text(self) -> str:
        return self.pick(self.sentences(1, 3), f"<p>{self.sentences(1, 3)}</p>")

    def menu(self, label: str = "") -> str:
        return self.box(("nav",), ("menu", "nav", "navbar", "breadcrumb", "main-menu"), self.links(2, 12), label)

    def advert(self, label: str = "") -> str:
        return self.box((), ("ad", "ads", "banner", "promo", "sponsored", "ad-box", "advert"), self.pick(self.text(), self.links(1, 2)), label)

    def notice(self, label: str = "") -> str:
        inner = self.text() + self.maybe(0.5, f"<button>{self.words(1, 2)}</button>")
        return self.box((), ("cookie-notice", "notice", "consent", "alert", "popup"), inner, label)

    def form(self, label: str = "") -> str:
        inner = f"<label>{self.words(1, 6)}</label><input><button>{self.words(1, 2)}</button>"
        inner = self.maybe(0.5, self.text()) + inner
        return self.pick(f"<form{label}>{inner}</form>", self.box((), ("newsletter", "subscribe", "search-form", "login"), f"<form>{inner}</form>", label))

    def comments(self, label: str = "") -> str:
        one = [self.box(("article", "li"), ("comment", "reply", "comment-body"), self.maybe(0.6, f"<b>{self.words(1, 2)}</b>") + self.text()) for _ in range(self.random.randint(1, 6))]
        return self.box((), ("comments", "discussion", "comment-list", "replies"), self.maybe(0.5, f"<h3>{self.words(1, 3)}</h3>") + "".join(one), label)

    def sidebar(self, label: str = "") -> str:
        inner = "".join(self.maybe(0.6, f"<h3>{self.words(1, 4)}</h3>") + self.pick(self.links(2, 8), self.text()) for _ in range(self.random.randint(1, 3)))
        return self.box(("aside",), ("sidebar", "related", "widget", "popular", "share"), inner, label)

    def header(self) -> str:
        return self.box(("header",), ("header", "masthead", "topbar"), self.pick(f"<p>{self.words(1, 6)}</p>", self.words(1, 6)) + self.maybe(0.5, self.menu()))

    def footer(self) -> str:
        inner = self.pick("&copy; ", "") + self.pick(self.words(1, 9), self.text()) + self.maybe(0.4, self.links(2, 8))
        return self.box(("footer",), ("footer", "copyright", "site-footer", "legal"), inner)

    def paragraph(self) -> str:
        inner = self.sentences(1, self.pick(1, 3, 12))
        return self.random.choices(
            (
                f"<p>{inner}</p>", f"<p><b>{inner}<br><p>{self.sentences(1, 4)}</p>", f"<h2>{self.words(1, 8)}</h2>",
                "<ul>" + "".join(f"<li>{self.words(1, 15)}</li>" for _ in range(3)) + "</ul>", f"<blockquote>{inner}</blockquote>",
                f'<p>{self.words(1, 9)} <a href="/x">{self.words(1, 4)}</a> {inner}</p>', f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr></table>",
            ),
            (12, 3, 2, 1, 1, 3, 1),
        )[0]

    def article(self) -> str:
        parts = [self.paragraph() for _ in range(self.random.choice((1, 2, 4, 8, 16)))]
        for extra in (self.advert, self.form, self.sidebar, self.notice):
            if self.random.random() < 0.12:
                parts.insert(self.random.randint(0, len(parts)), extra(NO))
        heading = f"<h1>{self.pick(self.words(1, 14), self.sentences(1, 3))}</h1>"
        title = self.maybe(0.8, self.pick(heading, heading, f"<header>{heading}</header>"))
        inner = title + "".join(parts) + self.maybe(0.15, self.comments(NO))
        return self.box(("article", "article", "main"), ("content", "post", "entry-content", "story", "article-body", "text"), inner, YES)

    def page(self) -> str:
        before = [self.maybe(0.6, part()) for part in (self.header, self.menu, self.advert, self.notice, self.form)]
        after = [self.maybe(0.45, part()) for part in (self.comments, self.sidebar, self.advert, self.form, self.notice)]
        if self.random.random() < 0.3:
            before.append(self.sidebar())
        self.random.shuffle(after)
        body = "".join(before) + self.article() + "".join(after)
        for _ in range(self.random.choice((0, 0, 1, 2))):
            body = self.box(("main",), ("page", "container", "wrapper", "main", "content"), body)
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{body}{self.maybe(0.8, self.footer())}</body></html>"
