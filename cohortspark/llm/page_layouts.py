"""Generate labelled training pages by rendering corpus text in random HTML layouts.

Crawled pages are unlabelled, whereas the main text of a synthetic page is known by construction.
The same prose fills both the article and the boilerplate, and components may be marked by semantic
tags, by class names or not at all, so a classifier has to learn from structure and context.
"""

import html
import random
import string
from collections.abc import Callable, Iterator, Sequence

# Maps each page component to its semantic tag and common CSS class names.
LAYOUT_COMPONENTS = {
    "frame": (
        "div",
        "container wrapper page site layout row col inner grid wrap content body box",
    ),
    "main": (
        "main",
        "main content primary main-content page-content main-column center",
    ),
    "article": (
        "article",
        "article post entry story content blog-post main news-item hentry",
    ),
    "title": ("header", "entry-header post-header article-head headline title"),
    "body": (
        "section",
        "entry-content post-body article-body story-text text prose content copy",
    ),
    "header": (
        "header",
        "header masthead site-header top topbar banner branding head logo",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination links crumbs",
    ),
    "sidebar": ("aside", "sidebar side aside widget secondary rail complementary"),
    "related": (
        "aside",
        "related more recommended popular teasers trending related-posts",
    ),
    "share": ("div", "share social sharing tags toolbar tools actions"),
    "advert": (
        "div",
        "ad ads advert advertisement sponsor sponsored promo ad-slot banner-ad",
    ),
    "notice": (
        "dialog",
        "cookie consent notice alert cookie-banner gdpr popup modal paywall",
    ),
    "form": ("form", "newsletter subscribe signup search login form contact respond"),
    "comments": (
        "section",
        "comments comment comment-list discussion replies responses thread",
    ),
    "comment": (
        "article",
        "comment reply comment-body response message user-comment cmt review",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}

# Purely presentational CSS classes, which may appear on any component.
STYLE_NAMES = (
    "left right text col row flex grid block border card small large dark wide".split()
)

# Common boilerplate phrases in English, German, French and Spanish.
PHRASES = {
    "menu": "Home|About us|Contact|News|Log in|Search|Startseite|Impressum|Accueil|Inicio|Next",
    "related": "Related articles|Read more|Most popular|You may also like|Mehr dazu|À lire aussi",
    "share": "Share|Share this article|Print|Email|Follow us|Teilen|Partager|Compartir",
    "advert": "Advertisement|Sponsored|Buy now and save|Special offer|Anzeige|Publicité|Publicidad",
    "notice": (
        "We use cookies to improve your experience.|By using this site you accept our policy."
        "|Accept all|Please enable JavaScript.|Diese Website verwendet Cookies."
        "|Ce site utilise des cookies.|Este sitio utiliza cookies."
    ),
    "form": "Subscribe to our newsletter|Your email address|Sign up|Submit|Leave a comment|Senden",
    "comments": "Comments|3 comments|Discussion|Kommentare|Commentaires|Comentarios",
    "comment": "Reply|says:|wrote:|2 days ago|Like|Report|Posted by|Antworten|Répondre|Responder",
    "footer": (
        "© All rights reserved.|Copyright ©|Privacy policy|Terms of use|Powered by"
        "|Alle Rechte vorbehalten.|Tous droits réservés.|Todos los derechos reservados."
    ),
}


def generate_labelled_pages(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``count`` pages as (html, main text), filled with words from ``texts``."""
    rng = random.Random(seed)
    words = [word for text in texts for word in text.split()]
    words += [_random_word(rng) for _ in range(5000 - len(words))]
    for _ in range(count):
        layout = _LayoutGenerator(words, rng)
        yield layout.page(), "\n\n".join(layout.article_blocks)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 7)))


class _LayoutGenerator:
    """Generator for one random page. Its methods render individual components as HTML."""

    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._named = rng.choice([0, 0, 0.6, 1, 1])
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        self._styled = rng.choice([0, 0, 0.2, 0.7])
        self._sentence_ends = rng.choice([0.3, 0.95, 1])
        self._insides: dict[str, str] = {}
        self.article_blocks: list[str] = []

    def page(self) -> str:
        top = self._some(
            {self._notice: 0.3, self._header: 0.6, self._menu: 0.8, self._advert: 0.3}
        )
        trailing_probs = {
            self._share: 0.2,
            self._related: 0.3,
            self._advert: 0.2,
            self._form: 0.15,
        }
        column = self._some({self._menu: 0.15, self._advert: 0.1})
        # Omit the article only if all components have descriptive class names. Otherwise a missing
        # article is indistinguishable from a short one.
        column += self._some({self._article: 0.9 if self._named == 1 else 1})
        column += self._some({**trailing_probs, self._comments: 0.5})
        columns = [self._part("main", column) if self._maybe(0.5) else column]
        for _ in range(self._chance.choice([0, 0, 1, 1, 2])):
            columns.insert(self._chance.choice([0, len(columns)]), self._sidebar())
        middle = (
            self._part("frame", "".join(columns))
            if self._maybe(0.5)
            else "".join(columns)
        )
        bottom = self._some({self._footer: 0.9, self._form: 0.1, self._notice: 0.2})
        body = column if self._maybe(0.04) else top + middle + bottom
        if self._maybe(0.15):
            body = self._as_table([[top], columns, [self._footer()]])
        if self._maybe(0.03):
            body = f"<form>{body}</form>"
        while self._maybe(0.3):
            body = self._part("frame", body)
        if self._maybe(0.1):
            component = self._chance.choice(
                ["sidebar", "sidebar", "header", "menu", "advert", "footer"]
            )
            body = f'<div class="{self._name("frame")} {self._name(component)}">{body}</div>'
        return f"<html><body>{body}</body></html>"

    def _as_table(self, rows: Sequence[Sequence[str]]) -> str:
        """Render a legacy table layout, where a cell may replace a component's outer element."""

        def render_cell(markup: str) -> str:
            return f"<td>{self._insides.get(markup, markup) if self._maybe(0.7) else markup}</td>"

        return f"<table>{''.join('<tr>' + ''.join(map(render_cell, row)) for row in rows)}</table>"

    def _article(self) -> str:
        title = ""
        if self._maybe(0.9):
            tag = self._chance.choice(["h1"] * 8 + ["h2", "h2", "div"])
            title = self._content(tag, self._text(1, 14, self._chance.choice([0, 0.5])))
            title = self._part("title", title) if self._maybe(0.2) else title
        if self._maybe(0.2):
            body = self._sections(self._chance.choice([1, 1, 3, 5]))
        else:
            body = self._paragraphs(
                self._chance.choice([1, 2, 2, 3, 4, 5, 7, 10, 15, 25])
            )
        body = self._part("body", body) if self._maybe(0.35) else body
        title += self._some({self._lookalike: 0.1})
        trailing = self._some(
            {self._share: 0.1, self._lookalike: 0.2, self._comments: 0.1}
        )
        if self._maybe(0.06):
            return title + body + trailing
        if self._maybe(0.08):
            return title + self._part("article", body + trailing)
        return self._part("article", title + body + trailing)

    def _sections(self, max_paragraphs: int) -> str:
        """Render article sections in identical wrappers. Adverts may share the outer wrapper."""
        inner_template = self._part("body", "{}")
        outer_template = self._part("frame", "{}") if self._maybe(0.4) else "{}"

        def render_section() -> str:
            paragraphs = inner_template.format(
                self._paragraphs(self._chance.randint(1, max_paragraphs))
            )
            fragments = filter(None, [paragraphs, self._some({self._advert: 0.2})])
            return "".join(map(outer_template.format, fragments))

        return self._times(2, 6, render_section)

    def _paragraphs(self, count: int) -> str:
        body = self._paragraph()
        for _ in range(count - 1):
            body += self._some({self._insert: 0.25}) + self._paragraph()
        return body + self._some({self._insert: 0.25})

    def _insert(self) -> str:
        """Render a block between paragraphs: either article content or boilerplate."""
        if self._maybe(0.35):
            boilerplate = [
                self._advert,
                self._advert,
                self._related,
                self._form,
                self._share,
            ]
            return self._chance.choice(boilerplate + [self._lookalike] * 4)()
        if self._maybe(0.3):
            return self._subheading()
        return self._some({self._subheading: 0.3}) + self._display()

    def _subheading(self) -> str:
        return self._content(
            self._chance.choice(["h2", "h2", "h3"]), self._text(1, 9, 0.3)
        )

    def _display(self) -> str:
        tag = self._chance.choice(["ul", "ul", "ol", "blockquote", "pre", "table"])
        if tag in ("ul", "ol"):
            max_words, period_prob = self._chance.choice([(6, 0), (12, 0.5), (30, 0.9)])
            items = self._times(
                2, 5, lambda: self._content("li", self._text(2, max_words, period_prob))
            )
            return f"<{tag}>{items}</{tag}>"
        if tag == "table":
            return f"<table>{self._times(2, 3, self._table_row)}</table>"
        if tag == "blockquote" and self._maybe(0.5):
            return f"<blockquote>{self._paragraph()}</blockquote>"
        return self._content(tag, self._text(1, 50, 0.3))

    def _table_row(self) -> str:
        return f"<tr>{self._times(2, 3, lambda: self._content('td', self._text(1, 6)))}</tr>"

    def _paragraph(self) -> str:
        max_words = self._chance.choice([2, 8, 25, 60, 60, 140])
        return self._content(
            self._paragraph_tag, self._text(1, max_words, self._sentence_ends)
        )

    def _content(self, tag: str, text: str) -> str:
        self.article_blocks.append(html.unescape(text))
        words = text.split(" ")
        if len(words) > 6 and self._maybe(0.2):
            start = self._chance.randrange(len(words) - 3)
            words[start : start + 3] = [self._link(" ".join(words[start : start + 3]))]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _lookalike(self) -> str:
        """Render boilerplate that is distinguishable from the article only by its tag or class."""
        component = self._chance.choice(
            ["sidebar", "advert", "notice", "form", "comments", "footer"]
        )
        tag = LAYOUT_COMPONENTS[component][0]
        inner_tag = self._chance.choice(["p", "p", "div", ""])
        inner = self._times(1, 2, lambda: self._line(self._text(5, 60, 0.9), inner_tag))
        if tag not in ("div", "section") and self._maybe(0.5):
            return f"<{tag}>{inner}</{tag}>"
        tag = "div" if inner_tag else self._chance.choice(["div", "p"])
        return f'<{tag} class="{self._name(component)}">{inner}</{tag}>'

    def _header(self) -> str:
        name = self._text(1, 3)
        inner = self._line(
            self._link(name) if self._maybe(0.5) else name, "h1", "h1", "div", ""
        )
        tagline = self._text(3, self._chance.choice([10, 35]), 0.6)
        inner += self._line(tagline, "p", "div") if self._maybe(0.4) else ""
        return self._part(
            "header", inner + self._some({self._menu: 0.5, self._form: 0.15})
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _share(self) -> str:
        return self._part("share", self._links("share", 2))

    def _related(self) -> str:
        def render_teaser() -> str:
            title = self._line(self._link(self._text(3, 10)), "h3", "h4", "div")
            return f"<div>{title}<p>{self._text(8, 35, 0.9)}</p></div>"

        entries = (
            self._times(1, 4, render_teaser)
            if self._maybe(0.4)
            else self._links("related", 10)
        )
        return self._part("related", self._heading("related") + entries)

    def _sidebar(self) -> str:
        def render_about() -> str:
            return self._heading("related") + self._line(
                self._text(8, 60, 0.9), "p", "p", "div"
            )

        widgets = {
            render_about: 0.6,
            self._related: 0.5,
            self._menu: 0.3,
            self._advert: 0.3,
        }
        return self._part(
            "sidebar", self._some({**widgets, self._form: 0.15}) or render_about()
        )

    def _advert(self) -> str:
        text = self._stock("advert", 3, 25, 0.8)
        inner = self._line(
            self._link(text) if self._maybe(0.4) else text, "", "", "p", "div"
        )
        return self._part("advert", inner, named=max(self._named, 0.7))

    def _notice(self) -> str:
        button = (
            f"<button>{self._stock('notice', 1, 2)}</button>"
            if self._maybe(0.5)
            else ""
        )
        return self._part(
            "notice", self._line(self._stock("notice", 8, 40, 0.9), "p", "") + button
        )

    def _form(self) -> str:
        label = self._line(self._stock("form", 2, 20, 0.5), "label", "p", "h3", "")
        fields = f"{label}<input><button>{self._stock('form', 1, 2)}</button>"
        return self._part("form", f"<form>{fields}</form>")

    def _comments(self) -> str:
        has_author, has_reply_link, is_list, is_wrapped = map(
            self._maybe, (0.7, 0.3, 0.25, 0.85)
        )
        byline_tag = self._chance.choice(["div", "h4", "p", ""])
        text_tag = self._paragraph_tag

        def render_comment() -> str:
            byline = f"{self._text(1, 2)} {self._stock('comment', 1, 1)}"
            inner = self._line(byline, byline_tag) if has_author else ""
            max_words = self._chance.choice([15, 40, 90])
            for _ in range(self._chance.choice([1, 1, 1, 2])):
                inner += self._line(
                    self._text(3, max_words, self._sentence_ends), text_tag
                )
            inner += self._link(self._stock("comment", 1, 1)) if has_reply_link else ""
            if is_list:
                return f"<li>{inner}</li>"
            return self._part("comment", inner) if is_wrapped else inner

        entries = self._times(1, 7, render_comment)
        entries = f"<ol>{entries}</ol>" if is_list else entries
        inner = self._heading("comments") + entries + self._some({self._form: 0.2})
        return self._part("comments", inner)

    def _footer(self) -> str:
        def render_notes() -> str:
            text = f"{self._stock('footer', 1, 4)} {self._text(1, 35, 0.7)}"
            return self._line(text, "", "", "p", "div")

        return self._part("footer", self._some({render_notes: 1, self._menu: 0.4}))

    def _part(self, component: str, inner: str, named: float | None = None) -> str:
        generic_tag = self._chance.choice(["div"] * 9 + ["section"])
        tag = (
            LAYOUT_COMPONENTS[component][0]
            if self._maybe(self._semantic)
            else generic_tag
        )
        classes = [_random_word(self._chance)] if self._maybe(0.3) else []
        classes += (
            self._chance.sample(STYLE_NAMES, 2) if self._maybe(self._styled) else []
        )
        if self._maybe(named or self._named):
            classes.append(self._name(component))
        markup = f'<{tag} class="{" ".join(classes)}">{inner}</{tag}>'
        self._insides[markup] = inner
        return markup

    def _name(self, component: str) -> str:
        return self._chance.choice(LAYOUT_COMPONENTS[component][1].split())

    def _links(self, component: str, max_words: int) -> str:
        count = self._chance.randint(2, 7)
        links = [self._link(self._stock(component, 1, max_words)) for _ in range(count)]
        if self._maybe(0.35):
            return self._chance.choice([" ", " | ", " · ", " &gt; "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _heading(self, component: str) -> str:
        heading = self._line(self._stock(component, 1, 3), "h2", "h3", "h4", "div")
        return heading if self._maybe(0.65) else ""

    def _line(self, text: str, *tags: str) -> str:
        tag = self._chance.choice(tags)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _stock(
        self, component: str, min_words: int, max_words: int, period_prob: float = 0.1
    ) -> str:
        if self._maybe(0.4):
            return self._chance.choice(PHRASES[component].split("|"))
        return self._text(min_words, max_words, period_prob)

    def _text(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        start = self._chance.randrange(len(self._words) - max_words)
        text = " ".join(
            self._words[start : start + self._chance.randint(min_words, max_words)]
        )
        return html.escape(
            text.rstrip(".,") + "." if self._maybe(period_prob) else text
        )

    def _some(self, renderer_probs: dict[Callable[[], str], float]) -> str:
        selected = [
            render for render, prob in renderer_probs.items() if self._maybe(prob)
        ]
        return "".join(
            render() for render in self._chance.sample(selected, len(selected))
        )

    def _times(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _maybe(self, prob: float) -> bool:
        return self._chance.random() < prob
