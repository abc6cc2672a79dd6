"""Training pages for the block labeller when no hand-labelled data is available.

Crawled pages that mark their article with HTML landmarks are labelled automatically. To cover other layouts, prose is
also inserted into synthetic pages, which mark their parts with semantic tags, with class names, or not at all.
"""

import random
from collections.abc import Sequence
from html import escape

from tillroll.llm.html_blocks import Page

# The tags and class names that sites commonly use for each part of a page.
PAGE_PARTS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu topnav links breadcrumb breadcrumbs crumbs pager pagination",
    ),
    "header": (
        "header",
        "header site-header page-header masthead banner top topbar head hdr logo brand",
    ),
    "footer": (
        "footer",
        "footer site-footer page-footer foot ftr bottom contentinfo copyright legal colophon",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget widgets rail complementary related related-posts popular teaser",
    ),
    "notice": (
        "div aside dialog",
        "notice cookie cookies cookie-banner consent gdpr alert popup modal overlay hidden",
    ),
    "advert": (
        "div aside",
        "ad ads advert adverts advertisement ad-slot adbox sponsor sponsored promo banner",
    ),
    "form": (
        "form",
        "form search newsletter subscribe signup login comment-form respond",
    ),
    "comments": (
        "section",
        "comments comment-list commentlist discussion responses replies disqus feedback thread",
    ),
    "comment": (
        "article div li blockquote",
        "comment comment-body reply response user-comment reader-comment review",
    ),
    "tools": (
        "footer nav aside",
        "share sharing social tags meta byline author toolbar actions recommended",
    ),
    "frame": (
        "main div",
        "main page wrapper wrap container content layout row primary site-content columns",
    ),
    "article": (
        "article article main",
        "article post entry story content main main-content blog-post text body news",
    ),
    "body": (
        "div section",
        "article-body entry-content post-content post-body story-body content text prose body",
    ),
}
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu search".split())
CONTENT_PARTS = ("frame", "article", "body")
# Start tags that look like boilerplate but that some sites wrap around the whole page.
MISLEADING_WRAPPERS = (
    "form",
    "div class=has-sidebar",
    "div class='with-ads menu-open'",
    "div class=comments-open",
)
# Common phrases in each boilerplate part.
BOILERPLATE_PHRASES = {
    "menu": "Home|About|Contact|News|Blog|Log in|Next|Previous|Skip to content",
    "footer": "© Copyright. All rights reserved.|Privacy policy|Terms of use|Imprint|Powered by",
    "sidebar": "Related articles|Most read|Popular posts|Categories|Archive|About us|You may also like|Read more",
    "notice": "We use cookies to improve your experience.|By using this site you accept our cookie policy.|Accept",
    "advert": "Advertisement|Sponsored|Buy now and save!|Special offer",
    "form": "Subscribe to our newsletter|Sign up|Search|Your email address|Leave a reply",
    "comments": "Comments|Reader comments|Reply|wrote:|says:",
    "tools": "Share this|Print|Tags:|Posted by|Follow us",
}
# Prepended to each main-content block during page generation, and stripped after parsing.
MAIN_CONTENT_MARKER = "\ue000"


def _name_words(parts) -> set[str]:
    return {
        f".{word}"
        for part in parts
        for word in PAGE_PARTS[part][1].replace("-", " ").split()
    }


def label_blocks_by_landmarks(page: Page) -> list[bool] | None:
    """Label each block True if it is inside the article and outside any boilerplate. Return None if ambiguous."""
    boilerplate_names = BOILERPLATE_TAGS | _name_words(PAGE_PARTS) - _name_words(
        CONTENT_PARTS
    )
    articles = [element for element in page.elements if element.names[0] == "article"]
    if len(articles) != 1:
        return None
    content_elements = {articles[0]}
    for element in page.elements:
        is_article_heading = (
            element.names[0] == "h1" and element.parent.parent is articles[0]
        )
        if is_article_heading or (
            element.parent in content_elements
            and boilerplate_names.isdisjoint(element.names)
        ):
            content_elements.add(element)
    labels = [block.element in content_elements for block in page.blocks]
    return labels if any(labels) else None


class SyntheticPageGenerator:
    """Generates pages with varied layouts. Boilerplate and article text are sampled from the same word sequence."""

    def __init__(self, words: Sequence[str], seed: int):
        self.rng = random.Random(seed)
        self.words = [escape(word) for word in words] + [
            self._gibberish() for _ in range(max(0, 2_000 - len(words)))
        ]
        self.tagged = self.named = 0.0

    def page(self) -> tuple[Page, list[bool]]:
        """Generate a parsed page and a label for each block, True for main content."""
        page = Page(self.html())
        labels = [block.text.startswith(MAIN_CONTENT_MARKER) for block in page.blocks]
        for block in page.blocks:
            block.text = block.text.replace(MAIN_CONTENT_MARKER, "")
        return page, labels

    def html(self) -> str:
        """Generate HTML in which every main-content block starts with ``MAIN_CONTENT_MARKER``."""
        rng, title = self.rng, self._text(2, 11)
        self.tagged, self.named = rng.choice(
            ((1, 0), (1, 0.5), (1, 1), (0, 1), (0, 1), (0.5, 0.6), (0, 0), (0, 0))
        )
        if self._chance(0.07):
            return rng.choice(
                (
                    self._article(title, ""),
                    self._paragraph(rng.choice(("p", "div", "br")), 12),
                )
            )
        top = self._some(
            (0.3, self._notice),
            (0.7, self._header),
            (0.75, self._menu),
            (0.3, self._advert),
        )
        bottom = self._some(
            (0.85, self._footer),
            (0.2, self._notice),
            (0.15, self._form),
            (0.15, self._advert),
        )
        trailer = self._some(
            (0.45, self._comments),
            (0.2, self._sidebar),
            (0.15, self._form),
            (0.15, self._advert),
        )
        placement = rng.choice(("article", "column", "column", "page", "page"))
        middle = self._some((0.15, self._menu), (0.1, self._advert))
        middle += self._article(
            title, trailer * (placement == "article")
        ) * self._chance(0.96) + trailer * (placement == "column")
        columns = [
            self._some((0.25, self._sidebar)),
            middle,
            self._some((0.45, self._sidebar)),
        ]
        if self._chance(0.12):
            plain_cells = (
                self._text(1, 6),
                self._links("menu", 2),
                self._blurb("advert", 25),
                self._blurb("footer", 30),
            )
            top, left, right, bottom = map(
                rng.choice, zip((top, columns[0], columns[2], bottom), plain_cells)
            )
            rows = ([top], [left, middle, right], [bottom])
            body = "".join(
                f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>"
                for row in rows
            )
            return f"<title>{title}</title><table>{body}</table>{trailer * (placement == 'page')}"
        columns[1] = self._perhaps("frame", middle, 0.4)
        body = (
            top
            + self._perhaps("frame", "".join(columns), 0.4)
            + trailer * (placement == "page")
            + bottom
        )
        if self._chance(0.05):
            body = f"<{rng.choice(MISLEADING_WRAPPERS)}>{body}"
        return f"<title>{title * self._chance(0.7)} {self._text(0, 3)}</title>{self._perhaps('frame', body, 0.3)}"

    def _article(self, title: str, trailer: str) -> str:
        rng = self.rng
        if self._chance(0.04):
            return self._perhaps(
                "article", self._paragraph(rng.choice(("p", "p", "br")), 30), 0.5
            )
        heading = self._tag(
            rng.choice(("h1",) * 6 + ("h2", "div")), self._main(title)
        ) * self._chance(0.85)
        header = heading + self._some((0.15, self._tools))
        if self._chance(0.2):
            header = self._tag("header" if self._chance(self.tagged) else "div", header)
        paragraph_tag = rng.choice(("p",) * 8 + ("div", "br"))
        max_words = rng.choice((8, 30, 60, 60, 100))
        inset_prob = rng.choice((0, 0.2, 0.5))
        template = (
            self._tag(rng.choice(("div", "div", "section")), "{}", 0.5)
            if self._chance(0.1)
            else "{}"
        )

        def build_section(num_paragraphs: int) -> str:
            paragraphs = (
                template.format(self._paragraph(paragraph_tag, max_words))
                for _ in range(num_paragraphs)
            )
            return "".join(
                self._some((inset_prob, self._inset)) + text
                for text in (*paragraphs, "")
            )

        if self._chance(0.15):
            body = "".join(
                self._part("body", build_section(rng.randint(1, 4)))
                for _ in range(rng.randint(2, 4))
            )
        else:
            body = self._perhaps(
                "body", build_section(rng.choice((1, 1, 2, 3, 4, 5, 6, 8, 12, 24))), 0.3
            )
        content = body + self._some((0.2, self._tools)) + trailer
        if self._chance(0.08):
            return self._part("frame", heading + self._part("article", content))
        return self._perhaps("article", header + content, 0.9)

    def _paragraph(self, tag: str, max_words: int) -> str:
        max_words = self.rng.choices((3, max_words, 400), (8, 90, 2))[0]
        text = self._main(
            self._sentences(
                1, max_words, self.rng.choice(list(BOILERPLATE_PHRASES)), 0.05
            )
        )
        text += (
            f" {self._link(1, 4)} {self._sentences(3, max_words)}"
            if self._chance(0.2)
            else ""
        )
        return f"{text}<br><br>" if tag == "br" else self._tag(tag, text)

    def _main(self, text: str) -> str:
        return MAIN_CONTENT_MARKER + (
            f'<a href="/">{text}</a>' if self._chance(0.04) else text
        )

    def _inset(self) -> str:
        """Generate an element to insert between article paragraphs, either main content or boilerplate."""
        rng = self.rng

        def build_items(tag: str, max_words: int) -> str:
            return "".join(
                self._tag(tag, self._main(self._text(1, max_words)))
                for _ in range(rng.randint(2, 4))
            )

        weighted_builders = (
            (
                6,
                lambda: self._tag(
                    rng.choice(("h2", "h2", "h3", "h4")), self._main(self._text(1, 8))
                ),
            ),
            (
                3,
                lambda: self._tag(
                    rng.choice(("ul", "ol")), build_items("li", rng.choice((4, 20)))
                ),
            ),
            (1, lambda: self._tag("blockquote", self._paragraph("p", 40))),
            (2, lambda: self._paragraph(rng.choice(("blockquote", "pre")), 40)),
            (
                1,
                lambda: self._tag(
                    "table",
                    "".join(
                        self._tag("tr", build_items(cell, 3))
                        for cell in ("th", "td", "td")
                    ),
                ),
            ),
            (1, lambda: self._tag("figure", self._paragraph("figcaption", 12))),
            (
                0.3,
                lambda: self._tag("dl", build_items("dt", 3) + build_items("dd", 15)),
            ),
            (4, self._advert),
            (
                self.named,
                lambda: self._named_paragraph(
                    rng.choice(("advert", "notice", "tools", "comment"))
                ),
            ),
            (1.5, rng.choice((self._sidebar, self._form, self._tools, self._menu))),
        )
        weights, builders = zip(*weighted_builders)
        return rng.choices(builders, weights)[0]()

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _header(self) -> str:
        site_name = self.rng.choice((self._link, self._text))(1, 4)
        site_name = self._tag(
            self.rng.choice(("div", "h1", "h2", "p", "span")), site_name
        )
        return self._part(
            "header",
            site_name
            + self._some((0.4, lambda: self._blurb("menu", 14)), (0.4, self._menu)),
        )

    def _footer(self) -> str:
        extras = self._some(
            (0.5, lambda: self._links("footer", 3)),
            (0.3, lambda: self._blurb("footer", 40)),
        )
        return self._part("footer", extras + self._blurb("footer", 30))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            content = self._some(
                (0.7, lambda: self._links("sidebar", 9)),
                (0.5, lambda: self._blurb("sidebar", 50)),
            )
            content = self._heading("sidebar") + (content or self._advert())
            is_teaser = self._chance(self.tagged / 6)
            return (
                self._tag("article", content)
                if is_teaser
                else self._perhaps("sidebar", content, 0.3)
            )

        return self._part(
            "sidebar",
            "".join(build_widget() for _ in range(self.rng.choice((1, 1, 2, 3)))),
        )

    def _notice(self) -> str:
        button = self._some((0.6, lambda: self._tag("button", self._text(1, 2))))
        return self._part("notice", self._blurb("notice", 35) + button, needs_name=True)

    def _advert(self) -> str:
        is_link = self._chance(0.4 if self.tagged or self.named else 0.7)
        content = self._link(2, 14) if is_link else self._blurb("advert", 25)
        return self._part("advert", content, needs_name=True)

    def _form(self) -> str:
        controls = f"<label>{self._text(1, 4)}</label><input><button>{self._text(1, 2)}</button>"
        form = (
            self._heading("form")
            + self._some((0.5, lambda: self._blurb("form", 25)))
            + controls * self._chance(0.8)
        )
        return self._perhaps("form", self._tag("form", form), 0.5)

    def _comments(self) -> str:
        has_author, has_wrapper, has_reply_link = (
            self._chance(prob) for prob in (0.6, 0.85, 0.3)
        )
        max_words = self.rng.choice((20, 50, 90))
        author_tag = self.rng.choice(("div", "p", "h4", "span"))
        tag = self.rng.choice(("p", "p", "p", "span"))

        def build_comment() -> str:
            author = (
                self._tag(author_tag, self._sentences(1, 3, "comments", 0.3))
                * has_author
            )
            text = "".join(
                self._tag(tag, self._sentences(3, max_words))
                for _ in range(self.rng.choice((1, 1, 1, 2)))
            )
            return self._perhaps(
                "comment",
                author + text + self._link(1, 1) * has_reply_link,
                has_wrapper,
            )

        thread = "".join(build_comment() for _ in range(self.rng.randint(1, 6)))
        thread = (
            self._tag(self.rng.choice(("ol", "ul")), thread)
            if thread.startswith("<li")
            else thread
        )
        return self._part(
            "comments", self._heading("comments") + thread, needs_name=True
        )

    def _tools(self) -> str:
        is_plain_text = (self.tagged == 1 or self.named == 1) and self._chance(0.5)
        return self._part(
            "tools",
            self._blurb("tools", 8) if is_plain_text else self._links("tools", 2),
        )

    def _named_paragraph(self, part: str) -> str:
        return f'<p class="{self.rng.choice(PAGE_PARTS[part][1].split())}">{self._sentences(2, 25)}</p>'

    def _links(self, part: str, max_words: int) -> str:
        links = [self._link(1, max_words, part) for _ in range(self.rng.randint(1, 6))]
        if self._chance(0.35):
            return self.rng.choice((" ", " | ", " &middot; ")).join(links)
        return self._tag("ul", "".join(f"<li>{link}</li>" for link in links))

    def _heading(self, part: str) -> str:
        return self._tag(
            self.rng.choice(("h2", "h3", "h4")), self._text(1, 4, part, 0.4)
        ) * self._chance(0.55)

    def _blurb(self, part: str, max_words: int) -> str:
        return self._tag(
            self.rng.choice(("p", "p", "span")),
            self._sentences(2, max_words, part, 0.4),
        )

    def _link(self, min_words: int, max_words: int, part: str | None = None) -> str:
        return f'<a href="/">{self._text(min_words, max_words, part, 0.3)}</a>'

    def _part(self, part: str, content: str, needs_name: bool = False) -> str:
        """Wrap a part in the current page's markup style. Set ``needs_name`` for parts with no dedicated HTML tag."""
        part_tag, class_name = (
            self.rng.choice(options.split()) for options in PAGE_PARTS[part]
        )
        tag = part_tag if self._chance(self.tagged) else "div"
        use_class_name = self._chance(max(self.named, 0.9 * self.tagged * needs_name))
        class_attr = (
            f' class="{class_name if use_class_name else self._gibberish()}"'
            * (use_class_name or self._chance(0.5))
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _perhaps(self, part: str, content: str, prob: float) -> str:
        return self._part(part, content) if self._chance(prob) else content

    def _some(self, *options) -> str:
        """Run each ``(probability, builder)`` option with its probability and join the results in random order."""
        fragments = [build() for prob, build in options if self._chance(prob)]
        return "".join(self.rng.sample(fragments, len(fragments)))

    def _sentences(
        self,
        min_words: int,
        max_words: int,
        part: str | None = None,
        phrase_prob: float = 0.0,
    ) -> str:
        return self._text(min_words, max_words, part, phrase_prob) + "." * self._chance(
            0.75
        )

    def _text(
        self,
        min_words: int,
        max_words: int,
        part: str | None = None,
        phrase_prob: float = 0.0,
    ) -> str:
        start = self.rng.randrange(len(self.words) - max_words)
        words = self.words[start : start + self.rng.randint(min_words, max_words)]
        if self._chance(0.03):
            words = words[:1] * len(words)
        if part and self._chance(phrase_prob):
            words[:3] = [self.rng.choice(BOILERPLATE_PHRASES[part].split("|"))]
        return " ".join(words)

    def _tag(self, tag: str, content: str, class_prob: float = 0.1) -> str:
        class_attr = f' class="{self._gibberish()}"' if self._chance(class_prob) else ""
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _gibberish(self) -> str:
        return "".join(
            self.rng.choices("abcdefghijklmnopqrstuvwxyz", k=self.rng.randint(4, 7))
        )

    def _chance(self, prob: float) -> bool:
        return self.rng.random() < prob
