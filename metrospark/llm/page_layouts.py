"""Made-up web pages with known article text, to train the page extractor on.

The pages vary in what surrounds the article and in how it is marked up: with plain or
semantic elements, telling or meaningless names, and unwanted parts beside and inside
the article.  Elements of the article, and those around it, carry ``data-article="1"``.
"""

from __future__ import annotations

import random

#: Unwanted parts: elements that may hold them, names they may carry, kinds of content.
UNWANTED = {
    "menu": ("nav nav div ul", "nav menu main-menu navbar breadcrumbs pagination", "links"),
    "header": ("header header div", "header masthead site-header topbar branding", "links short"),
    "footer": ("footer footer div", "footer site-footer legal copyright colophon", "links short text"),
    "sidebar": ("aside aside div section", "sidebar widget related trending right-rail more-stories", "links text cards"),
    "notice": ("div div section dialog", "cookie-notice consent alert popup subscribe privacy-banner", "short text"),
    "advert": ("div div aside section", "ad advert sponsored promo banner-ad ads", "short text"),
    "form": ("form form div", "newsletter search signup login contact-form", "fields"),
    "share": ("div ul", "share social follow share-tools", "links short"),
    "comments": ("section div div ol", "comments comment-list discussion replies disqus reader-comments", "talk"),
}
ARTICLE = "article post entry content story main-content article-body post-content text"
PLAIN = "c1 box wrap col row block x7 inner container grid"


class Layout:
    def __init__(self, random_: random.Random):
        self.r = random_
        self.telling = self.r.random() < 0.8  # do names say what a part is?

    def words(self, low: int, high: int) -> str:
        word = lambda: "".join(self.r.choice("aeioulnrstdmk") for _ in range(self.r.randrange(2, 10)))
        out = [word() + self.r.choice(["", "", "", "", "", ",", "."]) for _ in range(self.r.randrange(low, high))]
        return " ".join(out).capitalize() + "."

    def tag(self, tag: str, body: str, names: str = "", mark: int = 0) -> str:
        name = self.r.choice((names if self.telling and names else PLAIN).split())
        key = self.r.choice(["class", "class", "id"]) if names or self.r.random() < 0.3 else ""
        return f"<{tag}" + (f' {key}="{name}"' if key else "") + f' data-article="{mark}">{body}</{tag}>'

    def content(self, kind: str) -> str:
        n = self.r.randrange(1, 7)
        link = lambda: f'<a href="/">{self.words(1, 5)}</a>'
        if kind == "links":
            return "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(n)) + "</ul>" if self.r.random() < 0.7 else " | ".join(link() for _ in range(n))
        if kind == "fields":
            return f"<label>{self.words(1, 4)}</label><input name=q><p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>"
        if kind == "cards":
            return "".join(f"<div><h4>{link()}</h4><p>{self.words(5, 25)}</p></div>" for _ in range(n))
        if kind == "talk":
            return f"<h3>{self.words(1, 3)}</h3>" + "".join(
                self.tag("div", f"<b>{self.words(1, 3)}</b><p>{self.words(4, 60)}</p>", "comment reply") for _ in range(n)
            )
        if kind == "text":
            return "".join(f"<p>{self.words(5, 40)}</p>" for _ in range(self.r.randrange(1, 3)))
        return self.words(2, 20)

    def unwanted(self, kind: str) -> str:
        tags, names, contents = UNWANTED[kind]
        tag = self.r.choice(tags.split())
        # A plain element without a telling name could be anything: give it one.
        telling, self.telling = self.telling, self.telling or tag in ("div", "section", "ul", "ol")
        out = self.tag(tag, self.content(self.r.choice(contents.split())), names)
        self.telling = telling
        return out

    def article(self) -> str:
        paragraph = lambda: f'<p data-article="1">{self.words(1, self.r.choice([3, 12, 40, 150]))}</p>'
        parts = [paragraph() for _ in range(self.r.choice([1, 1, 2, 4, 9, 20]))]
        extra = {
            "h2": self.words(1, 8),
            "blockquote": paragraph(),
            "pre": self.words(3, 30),
            "figure": f'<img src=x><figcaption data-article="1">{self.words(3, 15)}</figcaption>',
            "ul": "".join(f'<li data-article="1">{self.words(2, 20)}</li>' for _ in range(4)),
            "table": '<tr data-article="1">' + f'<td data-article="1">{self.words(1, 4)}</td>' * 3 + "</tr>",
        }
        for tag, body in extra.items():
            if self.r.random() < 0.2:
                parts.insert(self.r.randrange(len(parts) + 1), f'<{tag} data-article="1">{body}</{tag}>')
        for kind in ("advert", "share", "sidebar", "form", "comments", "notice"):
            if self.r.random() < 0.15:
                parts.insert(self.r.randrange(len(parts) + 1), self.unwanted(kind))
        title = f'<h1 data-article="1">{self.words(2, 12)}</h1>' if self.r.random() < 0.8 else ""
        return self.tag(self.r.choice(["article", "article", "main", "div", "section"]), title + "".join(parts), ARTICLE, 1)

    def page(self) -> str:
        body = self.article()
        for _ in range(self.r.randrange(3)):
            beside = self.unwanted(self.r.choice(["sidebar", "advert", "comments"])) if self.r.random() < 0.4 else ""
            body = self.tag(self.r.choice(["div", "div", "main", "section"]), body + beside, "", 1)
        before = [k for k in ("notice", "header", "menu", "advert", "form") if self.r.random() < 0.5]
        after = [k for k in ("comments", "sidebar", "advert", "form", "notice", "share", "footer") if self.r.random() < 0.4]
        parts = [*map(self.unwanted, before), body, *map(self.unwanted, after)]
        return f'<html data-article="1"><head><title>{self.words(2, 9)}</title></head><body data-article="1">{"".join(parts)}</body></html>'


def training_pages(n: int, seed: int = 1) -> list[str]:
    source = random.Random(seed)
    return [Layout(source).page() for _ in range(n)]
