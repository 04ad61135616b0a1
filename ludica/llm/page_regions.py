"""Labelled example pages for the main-text model: common page regions, put together in many ways.

Each region is written as markup with made-up filler text and a label. `example_pages` builds pages from
them; an element with the attribute data-main="1" starts main text and data-main="0" ends it again.
"""

from __future__ import annotations

import random

ASIDE = """
<nav><ul>{links}</ul></nav>
<div class="menu main-menu"><ul>{links}</ul></div>
<div id="navbar" role="navigation">{link}{link}{link}</div>
<header><a href="/">{few}</a><div>{few}</div></header>
<div class="header site-header"><p>{few}</p>{link}</div>
<div class="breadcrumbs">{link} {link}</div>
<footer>&copy; {few} <p>{some}</p></footer>
<div id="footer"><ul>{links}</ul><p>{some}</p></div>
<aside><h3>{few}</h3><p>{some}</p><ul>{links}</ul></aside>
<div class="sidebar widget"><h3>{few}</h3><p>{some}</p></div>
<div class="related recommended-posts"><h3>{few}</h3><ul>{links}</ul></div>
<div class="ad">{some}</div>
<div class="advert sponsored ads banner promo"><p>{some}</p></div>
<div id="cookie-notice" class="cookie consent gdpr"><p>{some}</p><button>{few}</button></div>
<div class="notice alert popup modal" role="alert"><p>{some}</p></div>
<div class="newsletter subscribe signup"><p>{some}</p></div>
<form action="/search"><label>{few}</label><select><option>{few}</option></select><button>{few}</button></form>
<div class="share social">{link}{link}</div>
<div class="tags meta pagination">{link}{link}</div>
<section id="comments" class="comments"><h2>{few}</h2><div class="comment"><p>{many}</p></div><div class="comment reply"><p>{some}</p></div></section>
<div class="comment-list discussion responses"><p>{many}</p><p>{some}</p></div>
<ol class="commentlist"><li><p>{some}</p></li><li><p>{many}</p></li></ol>
<div class="login copyright disclaimer legal"><p>{some}</p></div>
"""
MAIN = """
article
main
article class="post"
section class="article"
div class="content"
div id="content"
div class="post entry"
div class="article-body"
div class="entry-content text"
div class="story" role="main"
div
"""
BLOCKS = "<p>{many}</p>|<p>{many}</p>|<p>{some}</p>|<p>{few}.</p>|<h2>{few}</h2>|<ul><li>{some}</li><li>{few}</li></ul>|<blockquote><p>{many}</p></blockquote>|<pre>{some}</pre>|<table><tr><td>{few}</td><td>{few}</td></tr></table>|<div><p>{many}</p></div>|<figure><figcaption>{some}</figcaption></figure>"


def example_pages(n: int = 160, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    letters = "aeioulnrst"

    def words(low: int, high: int) -> str:
        said = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(said)

    def fill(markup: str) -> str:
        link = lambda: f'<a href="/{words(1, 1)}">{words(1, 3)}</a>'
        makers = {
            "{links}": lambda: "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 7))),
            "{link}": link,
            "{few}": lambda: words(1, 5),
            "{some}": lambda: words(5, 20) + ".",
            "{many}": lambda: ". ".join(words(6, 20) for _ in range(rng.randint(2, 7))) + ".",
        }
        for name, make in makers.items():
            while name in markup:
                markup = markup.replace(name, make(), 1)
        return markup

    asides, mains, blocks = ASIDE.strip().split("\n"), MAIN.strip().split("\n"), BLOCKS.split("|")
    aside = lambda: fill(rng.choice(asides)).replace(">", ' data-main="0">', 1)
    pages = []
    for _ in range(n):
        main = rng.choice(mains)
        body = ["<h1>{few}</h1>"] * rng.randint(0, 1) + rng.choices(blocks, k=rng.randint(1, 9))
        body = [fill(b) for b in body]
        if rng.random() < 0.4:
            body.insert(rng.randint(1, len(body)), aside())
        text = f'<{main} data-main="1">{"".join(body)}</{main.split()[0]}>'
        text = f"<div>{text}{aside()}</div>" if rng.random() < 0.4 else text
        around = [aside() for _ in range(rng.randint(1, 5))]
        at = rng.randint(0, len(around))
        head = f"<head><title>{words(2, 8)}</title></head>"
        pages.append(f"<html>{head}<body>{''.join(around[:at])}{text}{''.join(around[at:])}</body></html>")
    return pages
