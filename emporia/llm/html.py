"""Main text of web pages by a tree-structured graphical model.

A page's elements form a tree. Each is either content or not. What an element looks like (tag, names in its
class, id and role, share of linked text, amount of text) speaks for one or the other, and so does what its
parent is. Messages passed from the leaves to the root and back combine all of that into each element's
exact probability of being content. Both kinds of potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from emporia.llm.labelled_pages import MARK, labelled_pages
from emporia.llm.text import chunks, texts_only

# What a tag holds after its name. Only a quote right after "=" begins a quoted value, which may hold ">".
VALUE = r"=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*)"
ATTRIBUTES = r"(?:[^=>]+|" + VALUE + r")*+"
# Comments, elements whose text is no page text, and tags. Of the skipped elements only svg can end in its
# own tag; names such as svg-icon are other elements.
TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|$)|svg(?=[\s/])" + ATTRIBUTES + r"(?<=/)>"
    r"|(script|style|noscript|template|textarea|svg|title|iframe)(?=[\s/>]|$).*?(?:</\1\s*>|$)"
    r"|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)(" + ATTRIBUTES + r")>)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=/]+)\s*(" + VALUE + r")?")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that flow within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr br img input".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag closes an open element of these kinds that it cannot be inside of.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# These hold all of a page, not only its article.
WHOLE = ("html", "body")
# What these tags say is what others say by a name.
NAMED = frozenset("article main nav aside header footer form".split())
HOLDS = frozenset("ul ol dl table select body article section div td th blockquote".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    within: tuple[str, ...] = ()  # the names of the nearest element around it that has any
    main: bool | None = None
    chars: int = 0
    linked: int = 0


@dataclass(slots=True)
class Page:
    """Elements in page order (inline ones are part of theirs), and blocks of text with their element."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The tree of a page, however well its tags are closed."""
    page = Page()
    elements, stack, pieces, links, last = page.elements, [("html", 0)], [], 0, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            at = stack[-1][1]
            if elements[at].tag in WHOLE:  # text beside other blocks is judged by itself
                elements.append(Element("text", at))
                at = len(elements) - 1
            page.blocks.append((at, text))
            elements[at].chars += len(text)

    def close(tags: tuple[str, ...], within: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                flush()
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    for token in TOKEN.finditer(source):
        if token.start() > last:
            text = source[last : token.start()]
            pieces.append(text)
            if links:
                elements[stack[-1][1]].linked += len(text)
        last = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        links = 0
        if token[2]:
            close((tag,), frozenset())
            continue
        flush()
        if tag in ("html", "head", "meta", "link"):
            continue
        close(("p",), HOLDS)
        if tag in CLOSES:
            close(CLOSES[tag], HOLDS - {"td", "th"} if tag == "tr" else HOLDS)
        if tag in VOID:
            continue
        found = {m[1].lower(): (m[2] or "")[1:].strip(" \t\r\n\"'") for m in ATTRIBUTE.finditer(token[4])} if "=" in token[4] else {}
        names = {n.lower() for k in ("class", "id", "role") if k in found for n in NAME.findall(found[k])}
        names |= {tag} & NAMED
        around = elements[stack[-1][1]]
        within = around.names or around.within
        elements.append(Element(tag, stack[-1][1], tuple(sorted(names)), within, found[MARK] == "yes" if MARK in found else None))
        stack.append((tag, len(elements) - 1))
    if last < len(source):
        pieces.append(source[last:])
    flush()
    for e in reversed(elements[1:]):
        elements[e.parent].chars += e.chars
        elements[e.parent].linked += e.linked
    return page


def signs(e: Element) -> list[str]:
    """What an element looks like, as the names of features."""
    links = min(4, 5 * e.linked // (e.chars + 1))
    kind = e.tag if e.names or e.within else f"{e.tag} by itself"
    own = [f"{kind} links {links}", f"chars {min(e.chars, 256).bit_length() // 2}"]
    return own + [f"name {n}" for n in e.names] + [f"within {n}" for n in e.within]


@dataclass
class Model:
    """Log odds of each feature for content, and how likely a child is content if its parent is not and if it is.

    The latter is known for the page and its body by themselves, as they hold everything else too.
    """

    odds: dict[str, float]
    given: dict[str, tuple[float, float]]

    @classmethod
    def train(cls, pages: list[str]) -> Model:
        """Counts over pages whose elements say by their mark if they are content; others are as their parent."""
        seen, total, kept = (Counter(), Counter()), [0, 0], {tag: [[1, 1], [1, 1]] for tag in (*WHOLE, "")}
        for source in pages:
            state: list[bool] = []
            elements = parse(source).elements
            for e in elements:
                parent = state[e.parent] if state else False
                state.append(parent if e.main is None else e.main)
                if len(state) > 1:
                    around = elements[e.parent].tag
                    kept[around if around in kept else ""][parent][state[-1]] += 1
                total[state[-1]] += 1
                seen[state[-1]].update(signs(e))
        rate = lambda f, s: (seen[s][f] + 0.5) / (total[s] + 1)
        odds = {f: math.log(rate(f, 1) / rate(f, 0)) for f in seen[0] | seen[1]}
        return cls(odds, {tag: tuple(k[1] / sum(k) for k in counts) for tag, counts in kept.items()})

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content, by passing messages up the tree and down again."""
        n = len(elements)
        own = [min(1e6, max(1e-6, math.exp(sum(self.odds.get(f, 0) for f in signs(e))))) for e in elements]
        up, message = own[:], [1.0] * n  # odds of content from below, and what a child tells its parent
        given = [self.given.get(elements[e.parent].tag, self.given[""]) for e in elements]
        for i in range(n - 1, 0, -1):
            u = up[i] = min(1e12, max(1e-12, up[i]))
            from_no, from_yes = given[i]
            message[i] = (1 - from_yes + from_yes * u) / (1 - from_no + from_no * u)
            up[elements[i].parent] *= message[i]
        up[0] = 0.0  # the page as a whole is not content
        odds = up[:]
        for i in range(1, n):
            above = odds[elements[i].parent] / message[i]  # the parent's odds without this child's say
            from_no, from_yes = given[i]
            odds[i] = up[i] * (from_no + from_yes * above) / (1 - from_no + (1 - from_yes) * above)
            odds[i] = min(1e12, max(1e-12, odds[i]))
        return [o / (1 + o) for o in odds]


def main_text(source: str, model: Model) -> str:
    page = parse(source)
    content = model.marginals(page.elements)
    return "\n".join(text for at, text in page.blocks if content[at] >= 0.5)


def extract_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, one line per block of text.

    Character references are decoded and white space within a block is one space. Pages that are null,
    empty or without content give an empty text. Repeated rows each have theirs; an empty table gives none.
    """
    model = model or Model.train(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sources in chunks(batches, "html"):
            text = pa.array([main_text(s.decode(), model) for s in sources], pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    return texts_only(pages, "page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
