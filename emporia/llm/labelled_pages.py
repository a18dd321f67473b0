"""Web pages with labels, to train the extraction of main text on.

The pages are composed by rule from common ways of building articles and what surrounds them. An element
with the mark "yes" is content and one with "no" is not; others are what their parent is.
"""

from __future__ import annotations

import random

MARK = "data-main"
ARTICLES = (
    '<article {m}>', '<main {m}>', '<main {m}><article>', '<div class="content" {m}>', '<div id="content" {m}>',
    '<div class="post-content" {m}>', '<div class="entry-content" {m}>', '<div class="article-body" {m}>',
    '<section class="story" {m}>', '<div role="main" {m}>', '<article class="post" {m}>', '<div class="text" {m}>',
)
# Articles that no name gives away; {x} is a name that no other page has. The body itself can be the article.
PLAIN = ("<div {m}>", '<div class="{x}" {m}>', '<div id="{x}" {m}><div class="{x}">', "<table {m}><tr><td>")
# What stands around or inside an article without being part of it; {l} links, {s} a short and {t} a longer text.
AROUND = (
    "<nav {m}><ul>{l}</ul></nav>", '<div class="menu" {m}><ul>{l}</ul></div>', '<ul class="breadcrumb" {m}>{l}</ul>',
    '<header {m}><div class="logo">{s}</div><ul>{l}</ul></header>', '<div id="header" {m}><p>{s}</p></div>',
    "<footer {m}>{t}</footer>", "<footer {m}><p>{s}</p><ul>{l}</ul></footer>", '<div id="footer" {m}><p>{t}</p></div>',
    "<aside {m}><h3>{s}</h3><ul>{l}</ul></aside>", "<aside {m}><p>{t}</p></aside>", '<div class="sidebar" {m}><h3>{s}</h3><p>{t}</p></div>',
    '<div class="ad" {m}>{t}</div>', '<div class="ads" {m}>{s}</div>', '<div class="advert" {m}><p>{t}</p></div>',
    '<div class="advertisement" {m}>{t}</div>', '<div class="sponsored" {m}><p>{t}</p></div>', '<section class="promo" {m}><p>{t}</p></section>',
    '<div class="banner" {m}><p>{s}</p></div>', '<div class="cookie-notice" {m}><p>{t}</p></div>', '<div class="notice" {m}>{t}</div>',
    '<div id="cookie-consent" {m}><p>{t}</p><button>{s}</button></div>', '<div class="popup modal" {m}><p>{t}</p></div>',
    '<div class="newsletter" {m}><p>{t}</p><form><label>{s}</label></form></div>', "<form {m}><p>{s}</p><select><option>{s}</option></select><button>{s}</button></form>",
    '<section class="comments" {m}><h3>{s}</h3><p>{t}</p><p>{t}</p></section>', '<ol class="comment-list" {m}><li><p>{t}</p></li><li><p>{t}</p></li></ol>',
    '<div id="comments" {m}><div class="comment"><p>{t}</p></div><div class="comment"><p>{t}</p></div></div>', '<div class="comment" {m}><p>{t}</p></div>',
    '<div class="share social" {m}><ul>{l}</ul></div>', '<div class="related" {m}><h3>{s}</h3><ul>{l}</ul></div>',
    "<div {m}><ul>{l}</ul></div>", '<div class="{x}" {m}><ul>{l}</ul></div>', '<div class="{x}" {m}>{a}</div>', "<ul {m}>{l}</ul>", "<p {m}>{a}</p>",
)
BODY = ("<p>{t}</p>",) * 6 + (
    "<p>{s}</p>", "<h2>{s}</h2>", "<ul><li>{s}</li><li>{t}</li></ul>", "<ol><li>{s}</li><li>{s}</li></ol>", "<blockquote><p>{t}</p></blockquote>", "<pre>{t}</pre>",
    "<div>{t}</div>", '<p>{t} <a href="/x">{s}</a> {t}</p>', "<table><tr><th>{s}</th><td>{s}</td></tr></table>", "<figure><figcaption>{s}</figcaption></figure>",
)


def labelled_pages(n: int = 800) -> list[str]:
    """``n`` pages, the same ones each time."""
    dice = random.Random(5)
    words = lambda a, b: " ".join("w" * dice.randint(1, 9) for _ in range(dice.randint(a, b)))

    def filled(part: str, label: str = "") -> str:
        links = [f'<a href="/">{words(1, 3)}</a>' for _ in range(dice.randint(2, 8))]
        name = lambda: "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        lists = {"{l}": lambda: "".join(f"<li>{a}</li>" for a in links), "{a}": lambda: " ".join(links)}
        for key, text in (lists | {"{x}": name, "{s}": lambda: words(1, 8), "{t}": lambda: words(4, 90)}).items():
            while key in part:
                part = part.replace(key, text(), 1)
        return part.replace("{m}", f'{MARK}="{label}"')

    pages = []
    for _ in range(n):
        inner = [filled(dice.choice(BODY)) for _ in range(dice.randint(1, 12))]
        if dice.random() < 0.1:  # verses, dialogues and lists of terms
            inner += [filled("<p>{s}</p>") for _ in range(dice.randint(20, 120))]
        if dice.random() < 0.4:
            inner.insert(dice.randint(0, len(inner)), filled(dice.choice(AROUND), "no"))
        start = dice.choice(dice.choice((ARTICLES, ARTICLES, PLAIN, ("",))))
        bare = not start and dice.random() < 0.3
        if bare:
            inner = [filled("{t}<br><br>{t}")]
        elif not start:
            inner = [part if MARK in part else part.replace(">", f' {MARK}="yes">', 1) for part in inner]
        article = filled(start, "yes") + f"<h1{' ' + MARK + '=yes' if not start else ''}>{words(2, 12)}</h1>" * dice.randint(0, 1) + "".join(inner)
        article += "".join(f"</{x.split()[0].rstrip('>')}>" for x in reversed(start.split("<")[1:]))
        wrap = dice.choice(("{}", "{}", '<div class="wrapper">{}</div>', '<div id="page"><div class="container">{}</div></div>')) if start else "{}"
        before, after = ("".join(filled(x, "no") for x in dice.sample(AROUND, dice.randint(1, 4))) for _ in range(2))
        body = f'<body {MARK}="yes">' if bare else "<body>"
        pages.append(f"<html>{body}{wrap.format(before + article + after)}</body></html>")
    return pages
