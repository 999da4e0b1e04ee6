"""Read an HTML page as a tree of blocks, and describe every block by numbers."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

#: Elements whose text is never shown as part of the page.
SILENT = {"script", "style", "template", "title", "textarea", "select", "button", "svg", "iframe", "noscript", "object"}
#: Elements that stand inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end by themselves when one of the same group starts, and what keeps them open.
GROUPS = {"li": ("li", {"ul", "ol"}), "dt": ("d", {"dl"}), "dd": ("d", {"dl"}), "tr": ("tr", {"table"})}
GROUPS |= {cell: ("cell", {"tr", "table"}) for cell in ("td", "th")} | {part: ("part", {"table"}) for part in ("thead", "tbody", "tfoot")}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMED_BY = {"class", "id", "role", "itemprop"}
#: Marks text as main text in pages made for learning.
MARK = "\ue000"


class Outline(HTMLParser):
    """The blocks of one page in page order, each text between block borders a block of its own.

    ``parent`` and ``end`` place a block: its descendants are the ones from the next place
    up to ``end``. ``names`` holds its tag and the words of its class, id and role.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.end, self.depth, self.names, self.texts, self.linked = [-1], [0], [0], [("<page>",)], [""], [0]
        self.open: list[tuple[int, str]] = [(0, "")]
        self.counts: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_size, self.silent = False, 0, ""
        self.feed(html)
        self.close()
        self.leave(0)

    def add(self, names: tuple[str, ...], text: str, linked: int) -> int:
        self.parent.append(self.open[-1][0])
        self.depth.append(len(self.open))
        self.end.append(len(self.end) + 1)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.end) - 1

    def flush(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.add(("<text>",), text, min(self.link_size, len(text)))
            self.pieces, self.link_size = [], 0

    def leave(self, level: int) -> None:
        """End all open blocks from ``level`` on."""
        self.flush()
        for place, tag in self.open[level:]:
            self.end[place] = len(self.end)
            self.counts[tag] -= 1
        del self.open[level:]

    def close_open(self, tags: set[str], until: set[str]) -> None:
        """End the innermost open block of ``tags``, unless one of ``until`` stands inside it."""
        if not any(self.counts[tag] > 0 for tag in tags):
            return
        for level in range(len(self.open) - 1, 0, -1):
            if self.open[level][1] in tags:
                self.leave(level)
                return
            if self.open[level][1] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
            self.pieces.append(" ")
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in INLINE:
            self.in_link = self.in_link or tag == "a"
        else:
            self.flush()
            self.in_link = False
            if self.open[-1][1] == "p":
                self.leave(len(self.open) - 1)
            if tag in GROUPS:
                group, until = GROUPS[tag]
                self.close_open({t for t, (g, _) in GROUPS.items() if g == group}, until)
            words = [w.lower() for key, value in attrs if key in NAMED_BY and value for w in NAME.findall(value[:500])]
            place = self.add((f"<{tag}>", *dict.fromkeys(words)), "", 0)
            if tag not in EMPTY:
                self.open.append((place, tag))
                self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE and tag not in EMPTY:
            self.close_open({tag}, set() if tag in ("body", "html") else {"td", "th"} - {tag})

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            self.link_size += len(data) if self.in_link else 0


FEATURES = (
    "characters words link_share density words_per_text marks depth own_for own_against above_for above_against "
    "below_for below_against siblings rank alike parent_share page_share place is_text words_before words_after"
).split()
PUNCTUATION = re.compile(r"[.,;:!?…。，]")


def describe(pages: list[Outline], weights: dict[str, float]) -> np.ndarray:
    """One row of ``FEATURES`` for each block of all ``pages``, in order.

    ``weights`` says how much a tag or a name speaks for main text (above zero) or against it.
    """
    sizes = np.array([len(p.end) for p in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)

    def joined(lists: list[list]) -> np.ndarray:
        return np.fromiter((x for part in lists for x in part), dtype=np.int64, count=len(first))

    n = len(first)
    parent = joined([p.parent for p in pages])
    root = parent < 0
    parent, end, here = np.where(root, 0, parent) + first, joined([p.end for p in pages]) + first, np.arange(n)
    texts = [t for p in pages for t in p.texts]
    chars = np.array([len(t) for t in texts], dtype=float)
    words = np.array([t.count(" ") + 1 if t else 0 for t in texts], dtype=float)
    marks = np.array([len(PUNCTUATION.findall(t)) for t in texts], dtype=float)
    is_text = chars > 0
    odds = [[weights.get(name, 0.0) for name in names] for p in pages for names in p.names]
    own_for = np.array([sum(w for w in row if w > 0) for row in odds])
    own_against = np.array([sum(w for w in row if w < 0) for row in odds])

    def below(values: np.ndarray) -> np.ndarray:
        """The sum over a block and all blocks inside it."""
        total = np.r_[0.0, np.cumsum(values)]
        return total[end] - total[here]

    def above(values: np.ndarray) -> np.ndarray:
        """The sum over all blocks around a block."""
        return np.cumsum(values - np.bincount(end, values, n + 1)[:-1]) - values

    all_chars, all_words, blocks, leaves = below(chars), below(words), (end - here).astype(float), below(is_text)
    some, page = np.maximum(all_chars, 1), np.maximum(all_chars[first], 1)
    siblings = np.bincount(parent[~root], minlength=n)[parent].astype(float)
    order = np.argsort(parent, kind="stable")
    starts = np.r_[0, np.flatnonzero(np.diff(parent[order])) + 1]
    rank = np.empty(n)
    rank[order] = here - np.repeat(starts, np.diff(np.r_[starts, n]))
    tags = np.unique([names[0] for p in pages for names in p.names], return_inverse=True)[1]
    _, kind, alike = np.unique(parent * (tags.max() + 1) + tags, return_inverse=True, return_counts=True)
    before = np.cumsum(chars) - chars
    # the texts next to a block; a page's first block, which has none, keeps pages apart
    places = np.flatnonzero(is_text | root)
    around = np.r_[0.0, words[places], 0.0]
    columns = [
        np.log1p(all_chars), np.log1p(all_words), below(joined([p.linked for p in pages]).astype(float)) / some,
        all_chars / blocks, all_words / np.maximum(leaves, 1), below(marks) / np.maximum(all_words, 1),
        joined([p.depth for p in pages]), own_for, own_against, above(own_for), above(own_against),
        (below(own_for) - own_for) / blocks, (below(own_against) - own_against) / blocks,
        np.log1p(siblings), rank / np.maximum(siblings, 1), alike[kind] / np.maximum(siblings, 1),
        all_chars / np.maximum(all_chars[parent], 1), all_chars / page, (before - before[first]) / page, is_text,
        np.log1p(around[np.searchsorted(places, here)]), np.log1p(around[np.searchsorted(places, end) + 1]),
    ]
    return np.stack([np.asarray(c, dtype=float) for c in columns], axis=1)
