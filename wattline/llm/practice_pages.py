"""Made-up web pages with marked main text, to train the block labeller on.

A page is a random arrangement of the usual regions (menus, notices, adverts, article,
sidebar, forms, reader comments, footer), each under one of many common tag and class
names or under names that say nothing.  Texts are invented words, alike in all
regions, with some of the words that menus, forms and notices really use.
"""

from __future__ import annotations

import random
from html import escape

#: Region and the opening tags that announce it.
REGIONS = {
    "header": "header|div class=header|div id=header|div class=site-header|div class=masthead|div class=topbar",
    "menu": "nav|div class=menu|div class=navigation|div id=nav|ul class=menu|div class=breadcrumb|nav class=navbar",
    "notice": "div class=cookie-notice|div class=notice|div class=banner|div role=dialog|div class=consent"
    "|div class=alert|div id=gdpr|div class=popup|section class=cookie-bar",
    "advert": "div class=ad|div class=ads|div class=advert|div class=advertisement|aside class=ad|div class=promo"
    "|div class=sponsored|ins class=adsbygoogle|div id=ad-top",
    "sidebar": "aside|div class=sidebar|div id=sidebar|aside class=widget|div class=related|section class=recommended"
    "|div class=trending|div class=widget-area",
    "form": "form|form class=search|form class=newsletter|div class=signup|div class=login-form|form id=subscribe",
    "comments": "section class=comments|div id=comments|div class=comment-list|ol class=commentlist"
    "|div class=responses|section id=discussion|div class=reader-comments",
    "footer": "footer|div class=footer|div id=footer|div class=site-footer|footer class=colophon|div class=copyright",
    "article": "article|main|article class=post|div class=article|div class=content|div id=content|div class=entry-content"
    "|div class=post-body|div class=article-body|div class=story|main id=main|div class=text|section class=article"
    "|div itemprop=articleBody class=body",
}
MEANINGLESS = "div|div class=row|div class=container|div class=wrapper|div class=inner|div class=col|section|div class=box"
#: Words of page furniture in several languages.
FURNITURE = """home about contact login menu search subscribe register privacy terms help next previous share
    start kontakt anmelden suche datenschutz impressum hilfe weiter zurück teilen accueil connexion recherche
    confidentialité aide suivant partager inicio contacto buscar privacidad ayuda siguiente compartir""".split()
CONSENT = "we use cookies accept reject settings akzeptieren ablehnen accepter refuser aceptar rechazar utilisons verwenden".split()
REPLIES = "reply report like says wrote antworten répondre responder ago".split()
RIGHTS = "© copyright all rights reserved alle rechte vorbehalten tous droits réservés derechos reservados".split()


class PageWriter:
    """Writes one page from a seed."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed)
        letters = "bdfghklmnprstvwzß" if self.pick.random() < 0.3 else "bcdfghlmnprstvçñ"
        self.syllables = [self.pick.choice(letters) + self.pick.choice("aeiouäéöü") for _ in range(40)]
        self.telling = self.pick.random() < 0.95  # do tags and classes say what a region is?

    def words(self, number: int, extra: list[str] = ()) -> list[str]:
        made = ["".join(self.pick.choices(self.syllables, k=self.pick.randint(1, 4))) for _ in range(number)]
        return [self.pick.choice(extra) if extra and self.pick.random() < 0.5 else word for word in made]

    def sentence(self, least: int = 3, most: int = 20, extra: list[str] = ()) -> str:
        return escape(" ".join(self.words(self.pick.randint(least, most), extra)).capitalize() + ".")

    def prose(self, most: int = 5, extra: list[str] = ()) -> str:
        return " ".join(self.sentence(extra=extra) for _ in range(self.pick.randint(1, most)))

    def line(self) -> str:
        """A short or odd paragraph, such as a single word, a number or a repeated word."""
        words = self.words(self.pick.choice([1, 1, 2, 3, 8, 30]))
        if self.pick.random() < 0.15:
            words = words[:1] * self.pick.choice([5, 50, 500])
        if self.pick.random() < 0.3:
            words = [word + self.pick.choice([word, " " + word, "***", "%", "42"]) for word in words]
        return " ".join(words) + self.pick.choice([".", ".", "", ",", ":"])

    def links(self, least: int, most: int) -> str:
        items = [f"<li><a href='/x'>{' '.join(self.words(self.pick.choice([1, 1, 2, 5]), FURNITURE))}</a></li>"
                 for _ in range(self.pick.randint(least, most))]
        return f"<ul>{''.join(items)}</ul>"

    def region(self, kind: str, inside: str, keep: bool = False, known: bool = False) -> str:
        telling = known or self.telling
        tag, _, rest = self.pick.choice((REGIONS[kind] if telling else MEANINGLESS).split("|")).partition(" ")
        rest = " ".join(part.replace("=", "='", 1) + "'" for part in rest.split())
        body = f"<{tag} {rest} data-keep='{int(keep)}'>{inside}</{tag}>"
        return f"<div class='wrap'>{body}</div>" if self.pick.random() < 0.2 else body

    def furniture(self, kind: str, known: bool = False) -> str:
        pick = self.pick
        if kind == "menu":
            inside = self.links(3, 9)
        elif kind == "header":
            inside = f"<a href='/'>{self.words(1)[0]}</a>" + (self.links(2, 6) if pick.random() < 0.5 else f"<h1>{self.sentence(1, 3)}</h1>")
        elif kind == "notice":
            inside = f"<p>{self.prose(2, CONSENT)}</p><button>{pick.choice(CONSENT)}</button>"
        elif kind == "advert":
            inside = pick.choice([self.prose(2), f"<p>{self.prose(2)}</p>", f"<a href='/ad'>{self.sentence()}</a>"])
        elif kind == "sidebar":
            inside = f"<h3>{self.sentence(1, 4)}</h3>" + pick.choice([self.links(2, 8), f"<p>{self.prose(3)}</p>"])
        elif kind == "form":
            inside = f"<label>{pick.choice(FURNITURE)}</label><input><p>{self.sentence()}</p><button>{pick.choice(FURNITURE)}</button>"
        elif kind == "comments":
            one = lambda: pick.choice(["<{0} class='comment'>{1}</{0}>", "<{0}>{1}</{0}>"]).format(
                pick.choice(["div", "li", "article"]),
                f"<b>{self.words(1)[0]}</b> {pick.choice(REPLIES)}<p>{self.prose(3)}</p><a href='#'>{pick.choice(REPLIES)}</a>",
            )
            inside = f"<h2>{self.sentence(1, 3)}</h2>" + "".join(one() for _ in range(pick.randint(1, 6)))
        else:
            inside = f"{' '.join(self.words(4, RIGHTS))}" + (self.links(2, 6) if pick.random() < 0.5 else f"<p>{self.sentence()}</p>")
        # Where a page's names say nothing, adverts and comments could not be told from the article.
        return self.region(kind, inside, known=known or kind in ("advert", "comments", "sidebar"))

    def article(self) -> str:
        pick, parts = self.pick, []
        if pick.random() < 0.8:
            parts.append(f"<h1>{self.sentence(1, 12)}</h1>")
        for _ in range(pick.choice([0, 1, 2, 4, 8, 15])):
            kind = pick.random()
            if kind < 0.5:
                close = "</p>" if pick.random() < 0.9 else ""
                parts.append(f"<p>{self.prose(pick.choice([1, 1, 6]))}{close}")
            elif kind < 0.8:
                parts.append(f"<p>{self.line()}</p>")
            elif kind < 0.85:
                parts.append(f"<h2>{self.sentence(1, 6)}</h2>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{self.sentence()}</li>" for _ in range(pick.randint(1, 5))) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote>{self.prose(2)}</blockquote>")
            else:
                parts.append("<table>" + "".join(f"<tr><td>{w}</td><td>{len(w)}</td></tr>" for w in self.words(3)) + "</table>")
        parts = parts or [f"<p>{self.prose()}</p>"]
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
            kind = pick.choice(["advert", "advert", "sidebar", "form", "notice"])
            parts.insert(pick.randint(1, len(parts)), self.furniture(kind, known=True))
        if pick.random() < 0.1:
            parts.append(self.furniture("comments"))
        whole = self.region("article", "".join(parts), keep=True)
        return self.region("article", whole) if pick.random() < 0.4 else whole

    def page(self) -> str:
        pick = self.pick
        some = lambda kinds: [self.furniture(kind) for kind in kinds if pick.random() < 0.5]
        body = some(["notice", "header", "menu", "advert", "form", "sidebar"])
        body += [self.article()] * (pick.random() < 0.95)
        body += some(["advert", "sidebar", "comments", "form", "menu", "notice"]) + some(["footer", "footer"])
        return f"<html><head><title>x</title></head><body>{''.join(body)}</body></html>"


def practice_pages(number: int, first_seed: int = 0) -> list[str]:
    """Pages whose main text carries ``data-keep='1'``; the same seeds give the same pages."""
    return [PageWriter(first_seed + i).page() for i in range(number)]
