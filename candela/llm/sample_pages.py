"""Made-up web pages whose main text is known, to learn page structure from.

Real pages come without labels. These vary what pages vary: the elements and names
around an article, their order and nesting, links and lengths, and unclosed tags.
Elements that hold the article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

ARTICLE = ["", "", "article", "post", "entry-content", "story-body", "main", "content", "articleText", "post-content"]
AROUND = {
    "nav": ["nav", "menu", "navbar", "main-menu", "breadcrumbs", "site-navigation"],
    "header": ["header", "masthead", "site-header", "top-banner"],
    "footer": ["footer", "site-footer", "copyright", "page-foot"],
    "aside": ["sidebar", "related", "widget", "side-column", "recommended"],
    "ad": ["ad", "ads", "advert", "advertisement", "promo", "sponsored", "banner"],
    "notice": ["cookie-notice", "notice", "consent", "alert", "gdpr-banner", "newsletter", "popup"],
    "form": ["search-form", "login", "subscribe", "signup"],
    "comments": ["comments", "comment-list", "discussion", "responses", "reader-comments"],
    "share": ["share", "social", "tags", "toolbar"],
}
TAG = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}


class PageMaker:
    """Writes sample pages, the same ones for the same seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        pick = self.random
        words = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(1, 9))) for _ in range(pick.randint(least, most))]
        return " ".join(w + ("." if pick.random() < 0.1 else "," if pick.random() < 0.05 else "") for w in words).capitalize() + "."

    def around(self, kind: str) -> str:
        """One part of a page that is not its article."""
        pick = self.random
        semantic = kind in TAG and pick.random() < 0.6
        tag = TAG[kind] if semantic else pick.choice(["div", "div", "section", "aside" if kind in ("ad", "aside") else "div"])
        name = "" if semantic and kind != "comments" and pick.random() < 0.5 else f' {pick.choice(["class", "class", "id"])}="{pick.choice(AROUND[kind])}"'
        if kind in ("nav", "share") or kind in ("aside", "footer") and pick.random() < 0.4:
            inner = "<ul>" + "".join(f'<li><a href="/">{self.words(1, 4)}</a></li>' for _ in range(pick.randint(2, 12))) + "</ul>"
        elif kind == "comments":
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                pick.choice(["<div class='comment'><p>{}</p></div>", "<p>{}</p>", "<li>{}</li>", "<article><p>{}</p></article>"]).format(
                    self.words(3, 80)) for _ in range(pick.randint(1, 8)))
        elif kind == "form":
            inner = f"<label>{self.words(1, 5)}</label><input name='q'><button>{self.words(1, 2)}</button>"
        else:
            text = self.words(2, 60 if kind in ("aside", "notice", "ad") else 15)
            inner = pick.choice([text, f"<p>{text}</p>", f"<h3>{self.words(1, 5)}</h3><p>{text}</p>", f"&copy; {text}"])
        return f"<{tag}{name}>{inner}</{tag}>"

    def block(self) -> str:
        """One block of the article."""
        pick, kind = self.random, self.random.random()
        text = self.words(1, pick.choice([5, 30, 120, 300]))
        if pick.random() < 0.2:
            text = f'{self.words(1, 20)} <a href="/">{self.words(1, 5)}</a> {text}'
        if kind < 0.7:
            return f"<p data-main>{text}</p>" if pick.random() < 0.9 else f"<p data-main><b>{text}<br>"
        if kind < 0.8:
            return f"<h2 data-main>{self.words(1, 8)}</h2>"
        if kind < 0.88:
            return "<ul data-main>" + "".join(f"<li data-main>{self.words(1, 20)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>"
        if kind < 0.94:
            return f"<blockquote data-main>{text}</blockquote>"
        return f"<div data-main>{text}</div>"

    def page(self) -> str:
        pick = self.random
        blocks = [f"<h1 data-main>{self.words(1, 14)}</h1>"] if pick.random() < 0.85 else []
        for _ in range(pick.choice([1, 2, 4, 8, 15, 30])):
            blocks.append(self.block())
            if pick.random() < 0.06:
                blocks.append(self.around(pick.choice(["ad", "share", "aside", "notice"])))
        if pick.random() < 0.15:
            blocks.append(self.around("comments"))
        tag, name = pick.choice(["article", "article", "main", "div", "section", "td"]), pick.choice(ARTICLE)
        main = f"<{tag} data-main" + (f' class="{name}"' if name else "") + f">{''.join(blocks)}</{tag}>"
        sides = [self.around(kind) for kind in ("aside", "ad", "comments", "share", "notice") if pick.random() < 0.3]
        parts = [main, *sides]
        if pick.random() < 0.5:
            pick.shuffle(parts)
        for _ in range(pick.choice([0, 0, 1, 2])):
            name = pick.choice(["", ' class="wrapper"', ' id="page"', ' class="container"', ' class="content"'])
            parts = [f"<div data-main{name}>{''.join(parts)}</div>"]
        top = [self.around(kind) for kind, chance in (("header", 0.5), ("nav", 0.8), ("notice", 0.2), ("ad", 0.4), ("form", 0.2)) if pick.random() < chance]
        end = [self.around(kind) for kind, chance in (("notice", 0.15), ("nav", 0.15), ("footer", 0.85)) if pick.random() < chance]
        return f"<html><head><title>{self.words(1, 6)}</title></head><body data-main>{''.join(top + parts + end)}</body></html>"
