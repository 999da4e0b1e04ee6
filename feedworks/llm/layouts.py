"""Made-up web pages to learn from: known parts in many common layouts, filled with words of real pages."""

from __future__ import annotations

import html
import random

from feedworks.llm.outline import MARK

#: Tags and class or id names under which pages commonly hold their main text.
MAIN = {
    "article": ["", "", "post", "story", "entry"],
    "main": ["", "content", "main"],
    "section": ["article", "content", "story", "post body"],
    "div": """article article-body article-content post post-content post-body entry entry-content story story-body
        content main main-content page-content body-text text blog-post news-text mw-body rich-text""".split(),
}
#: The same for the other parts of a page, by what they hold.
OTHERS = {
    "links": {
        "nav": ["", "", "main-nav", "breadcrumbs"],
        "div": "nav menu navbar navigation breadcrumb top-menu mega-menu pagination pager tags toc".split(),
        "ul": "menu nav-list links categories".split(),
    },
    "header": {"header": ["", "", "site-header"], "div": "header site-header masthead top-bar logo branding banner".split()},
    "footer": {"footer": ["", "", "site-footer"], "div": "footer site-footer copyright legal bottom colophon".split()},
    "side": {
        "aside": ["", "", "sidebar", "related"],
        "div": "sidebar side-bar widget related related-posts recommended trending popular more-stories rail author-box".split(),
    },
    "notice": {
        "div": """cookie cookie-notice cookie-banner consent gdpr notice notification alert newsletter subscribe popup modal
            overlay paywall disclaimer""".split(),
        "section": ["cookie-consent", "newsletter", "notice"],
    },
    "ad": {"div": "ad ads advert advertisement ad-slot sponsor sponsored promo promotion banner-ad adsense".split(), "aside": ["ad", "promo"]},
    "form": {"form": ["", "", "search", "login", "contact"], "div": ["search-form", "login-form", "signup", "contact-form"]},
    "comments": {
        "section": ["comments", "comments", "discussion", "responses"],
        "div": "comments comment-list comment respond replies discussion user-comments disqus feedback".split(),
        "ol": ["comment-list", "comments"],
    },
    "tools": {"div": "share social share-buttons toolbar meta post-meta byline rating print".split(), "ul": ["share", "social"]},
}
#: Names around everything, which say nothing.
WRAPPERS = ["", "wrapper", "container", "page", "row", "col", "inner", "site", "layout", "grid", "column", "block"]


class Layout:
    """One page, drawn at random. Main text carries ``MARK``."""

    def __init__(self, draw: random.Random, words: list[str]):
        self.draw, self.words = draw, words

    def text(self, most: int) -> str:
        """Consecutive words, few or many."""
        size = min(most, max(1, int(self.draw.lognormvariate(2.5, 1.3))))
        start = self.draw.randrange(len(self.words))
        return html.escape(" ".join(self.words[start : start + size]), quote=False)

    def wrap(self, tag: str, name: str, inner: str) -> str:
        how = self.draw.choice(["class", "class", "id"])
        return f'<{tag} {how}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def named(self, kinds: dict[str, list[str]], inner: str, unknown: float = 0.08) -> str:
        """A block under one of its usual names or, in a share ``unknown`` of cases, one that says nothing."""
        if self.draw.random() < unknown:
            return self.wrap("div", self.draw.choice(["", "x1", "qq", "blk"]), inner)
        tag = self.draw.choice(["article", *kinds] if "article" in kinds else list(kinds))
        return self.wrap(tag, self.draw.choice(kinds[tag]), inner)

    def link(self) -> str:
        return f'<a href="/">{self.text(5)}</a>'

    def paragraphs(self, least: int, most: int, mark: str = "") -> list[str]:
        count = self.draw.randint(least, most)
        return [f"<p>{mark}{self.text(200)}{' ' + self.link() if self.draw.random() < 0.15 else ''}</p>" for _ in range(count)]

    def other(self, kind: str, unknown: float = 0.08) -> str:
        """A part that is not main text."""
        some = range(self.draw.randint(1, 8))
        if kind == "links" or (kind in ("side", "header", "footer", "tools") and self.draw.random() < 0.5):
            items = [f"<li>{self.link()}</li>" for _ in some]
            inner = f"<ul>{''.join(items)}</ul>" if self.draw.random() < 0.7 else " ".join(self.link() for _ in some)
        elif kind == "form":
            inner = f"<label>{self.text(6)}</label><input><button>{self.text(2)}</button>" + self.draw.choice(["", f"<p>{self.text(20)}</p>"])
        elif kind == "comments":
            tag = self.draw.choice(["div", "div", "div", "li", "li", "article"])
            rows = [self.wrap(tag, self.draw.choice(["comment", "reply", ""]), p) for p in self.paragraphs(1, 6)]
            inner = f"<h3>{self.text(4)}</h3>" + "".join(rows)
        else:
            text = self.text(40)
            inner = self.draw.choice([text, f"<p>{text}</p>", f"<h4>{self.text(5)}</h4><p>{text}</p>", f"{text} {self.link()}"])
        return self.named(OTHERS[kind], inner, unknown)

    def body(self) -> str:
        """The main text, now and then with other parts inside."""
        parts = self.paragraphs(0 if self.draw.random() < 0.1 else 1, 14, MARK)
        extras = {
            "h2": lambda: f"<h2>{MARK}{self.text(8)}</h2>",
            "h3": lambda: f"<h3>{MARK}{self.text(8)}</h3>",
            "h4": lambda: f"<h4>{MARK}{self.text(8)}</h4>",
            "list": lambda: f"<ul>{''.join(f'<li>{MARK}{self.text(20)}</li>' for _ in range(self.draw.randint(2, 6)))}</ul>",
            "quote": lambda: f"<blockquote><p>{MARK}{self.text(40)}</p></blockquote>",
            "table": lambda: f"<table><tr><td>{MARK}{self.text(4)}</td><td>{MARK}{self.text(4)}</td></tr></table>",
            "bare": lambda: MARK + self.text(80),
            "figure": lambda: f"<figure><img><figcaption>{MARK}{self.text(12)}</figcaption></figure>",
            "pre": lambda: f"<pre>{MARK}{self.text(30)}</pre>",
        }
        for make in extras.values():
            if self.draw.random() < 0.2:
                parts.insert(self.draw.randint(0, len(parts)), make())
        for kind in ("ad", "side", "tools", "notice", "links", "form"):
            if self.draw.random() < 0.12:
                parts.insert(self.draw.randint(0, len(parts)), self.other(kind, 0))
        if self.draw.random() < 0.15:
            parts.append(self.other("comments", 0))
        if self.draw.random() < 0.8:
            title = f"<h1>{MARK}{self.text(12)}</h1>"
            parts.insert(0, f"<header>{title}</header>" if self.draw.random() < 0.15 else title)
        return self.named(MAIN, "".join(parts))

    def page(self) -> str:
        if self.draw.random() < 0.05:  # nothing but text
            return "".join(self.paragraphs(1, 5, MARK)) if self.draw.random() < 0.7 else MARK + self.text(200)
        before = [self.other(k) for k in ("header", "links", "notice", "ad", "form", "side") if self.draw.random() < 0.45]
        after = [self.other(k) for k in ("comments", "side", "links", "ad", "tools", "notice", "form", "footer") if self.draw.random() < 0.45]
        self.draw.shuffle(before)
        middle = self.body()
        if self.draw.random() < 0.4:
            near = after.pop(0) if after else ""
            middle = self.wrap("div", self.draw.choice(WRAPPERS), middle + near)
        inner = "".join([*before, middle, *after])
        for _ in range(self.draw.randint(0, 2)):
            inner = self.wrap("div", self.draw.choice(WRAPPERS), inner)
        if self.draw.random() < 0.05:
            inner = f"<form>{inner}</form>"
        return f"<html><head><title>{self.text(8)}</title></head><body>{inner}</body></html>"
