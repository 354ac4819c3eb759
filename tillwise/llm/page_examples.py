"""Generate labelled training pages for the block classifier from an unlabelled crawl.

Pages with article markup are labelled from that markup. To cover pages without it, crawl text is
also rendered into synthetic pages with common layouts, where the article and boilerplate are known.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Sequence
from html import escape

from tillwise.llm.html_blocks import Block, parse_blocks

# The semantic tag and common CSS class names for each kind of boilerplate.
BOILERPLATE = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs",
    ),
    "header": ("header", "masthead topbar brand branding logo banner"),
    "footer": ("footer", "footer foot colophon copyright legal contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related recommended popular trending",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert modal popup paywall hidden",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement sponsor sponsored promo adsbygoogle",
    ),
    "form": ("form", "form newsletter subscribe signup login search"),
    "sharing": ("aside", "share sharing social tags toolbar complementary"),
    "comments": (
        "section",
        "comments comment replies reply discussion responses disqus respond",
    ),
}
# Common phrases for each kind of boilerplate.
BOILERPLATE_PHRASES = {
    "menu": ["Home", "About us", "Contact", "Skip to content", "Next page"],
    "header": ["Sign in", "Welcome to our site"],
    "footer": ["© All rights reserved.", "Privacy policy · Terms of use", "Powered by"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Read more"],
    "notice": [
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "form": ["Subscribe to our newsletter", "Your email", "Search"],
    "sharing": ["Share this", "Follow us", "Tags:"],
    "comments": ["Comments", "Leave a reply", "Reply", "says:", "wrote:"],
}
ARTICLE_CLASS_NAMES = "article content post entry story main text body prose".split()
NEUTRAL_CLASS_NAMES = (
    "container wrapper wrap inner row col page site box block item list section".split()
)

_BOILERPLATE_MARKERS = frozenset(
    ["nav", "footer", "aside", "dialog", "form", "button", "menu"]
    + [f".{name}" for _, names in BOILERPLATE.values() for name in names.split()]
)
# Unicode private-use character that marks article text in a generated page.
_ARTICLE_MARKER = chr(0xE000)

Example = tuple[list[Block], list[float]]


def label_blocks_from_markup(html: str) -> Example:
    """Label a page's blocks from its markup: 1 for article, 0 for boilerplate, NaN if unknown."""
    blocks = parse_blocks(html)

    def label_block(block: Block) -> float:
        if block.path & _BOILERPLATE_MARKERS:
            return 0.0
        return 1.0 if "article" in block.path and block.link_share < 0.5 else math.nan

    return blocks, list(map(label_block, blocks))


class HtmlPageGenerator:
    """Renders `words` in random layouts, from fully semantic HTML to meaningless class names."""

    def __init__(self, words: Sequence[str]) -> None:
        self._words = [escape(word.replace(_ARTICLE_MARKER, "")) for word in words] or [
            "text"
        ]
        self._rng = random.Random(0)
        self._semantic = self._named = self._clutter = 0.0

    def example(self) -> Example:
        """Generate a page and return its blocks, labelled 1 for article text and 0 otherwise."""
        blocks = parse_blocks(self._page())
        clean_blocks = [
            block._replace(text=block.text.replace(_ARTICLE_MARKER, ""))
            for block in blocks
        ]
        return clean_blocks, [float(_ARTICLE_MARKER in block.text) for block in blocks]

    def _page(self) -> str:
        styles = [(1, 0), (1, 1), (1, 0.5), (0.5, 1), (0, 1), (0, 1), (0, 0)]
        self._semantic, self._named = self._rng.choice(styles)
        self._clutter = self._rng.choices([0, 0.4, 1], [1, 2, 7])[0]
        main_content = (
            self._article() if self._chance(0.95) else self._furniture("menu")
        )
        middle = self._some(0.15, "menu", "advert", "notice") + main_content
        middle += self._some(0.25, "sharing", "comments", "sidebar", "advert", "form")
        if self._chance(0.5):
            middle = self._wrap(middle, "main", ARTICLE_CLASS_NAMES)
        top = self._some(0.75, "header", "menu") + self._some(
            0.3, "notice", "advert", "sidebar"
        )
        bottom = self._some(0.3, "comments", "sidebar", "advert", "form")
        page = (
            top
            + middle
            + bottom
            + self._some(0.85, "footer")
            + self._some(0.2, "notice")
        )
        return self._box(page) if self._chance(0.4) else page

    def _article(self) -> str:
        paragraph_tag = self._rng.choices(
            ["p", "div", "section", "span"], [20, 3, 1, 1]
        )[0]
        title = f"<h1>{self._own(2, 12)}</h1>" if self._chance(0.8) else ""
        parts = [f"<{paragraph_tag}>{self._own(1, 120)}</{paragraph_tag}>"]
        for _ in range(self._count(1, 24) - 1):
            parts.append(self._article_part(paragraph_tag))
            parts.append(
                self._some(0.02, "advert", "sidebar", "form", "sharing", "notice")
            )
        body = "".join(parts)
        if self._chance(0.3):
            body = self._wrap(body, "section", ARTICLE_CLASS_NAMES)
        if self._chance(0.25):
            title = self._wrap(
                title, "header", ["entry-header", "post-title", "article-head"]
            )
        footer = self._some(0.12, "sharing", "footer", "comments", "menu")
        tag = self._rng.choices(["article", "main"], [4, 1])[0]
        return self._wrap(
            title + self._some(0.08, "sharing") + body + footer,
            tag,
            ARTICLE_CLASS_NAMES,
        )

    def _article_part(self, paragraph_tag: str) -> str:
        heading_tag = self._rng.choice(["h2", "h2", "h3", "h4"])
        kinds = [
            paragraph_tag,
            heading_tag,
            "ul",
            "ol",
            "blockquote",
            "pre",
            "table",
            "figure",
            "link",
        ]
        kind = self._rng.choices(kinds, [24, 3, 1, 0.5, 1, 0.5, 0.5, 0.5, 3])[0]
        if kind == "link":
            return f"<p>{self._own(3, 60)} <a>{self._text(1, 8)}</a> {self._text(1, 30)}</p>"
        if kind in ("ul", "ol"):
            inner = "".join(f"<li>{self._own(1, 40)}" for _ in range(self._count(2, 6)))
        elif kind == "table":
            inner = "".join(
                f"<tr><td>{self._own(1, 6)}<td>{self._own(1, 20)}" for _ in range(2)
            )
        elif kind == "figure":
            inner = f"<figcaption>{self._own(2, 20)}</figcaption>"
        elif kind == "blockquote":
            inner = self._rng.choice(["", "<p>"]) + self._own(3, 80)
        else:
            inner = self._own(1, 10 if kind == heading_tag else 150)
        return f"<{kind}>{inner}</{kind}>"

    def _furniture(self, kind: str) -> str:
        def sample_text(max_words: int) -> str:
            phrase = self._rng.choice(BOILERPLATE_PHRASES[kind])
            return (
                f"{phrase} {self._text(1, 4)}"
                if self._chance(0.3)
                else self._text(1, max_words)
            )

        heading = self._rng.choice(
            ["", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]
        ).format(sample_text(4))
        template = self._rng.choice(["{}", "<p>{}</p>", "<div>{}</div>"])
        if kind in ("menu", "sharing"):
            inner = self._links()
        elif kind == "header":
            inner = self._rng.choice(["<h1>{}</h1>", "<a>{}</a>", template]).format(
                sample_text(8)
            )
            inner += self._some(0.5, "menu")
        elif kind == "comments":
            inner = heading + "".join(
                self._comment(sample_text(3)) for _ in range(self._count(1, 6))
            )
        elif kind == "form":
            inner = f"{heading}{template.format(sample_text(20))}<input><button>{sample_text(2)}</button>"
        else:
            extras = {"sidebar": self._links(), "footer": self._links()}
            inner = (
                template.format(sample_text(80))
                if kind not in extras or self._chance(0.7)
                else ""
            )
            inner = (
                heading * (kind == "sidebar")
                + inner
                + extras.get(kind, "") * self._chance(0.6)
            )
        tag, class_names = BOILERPLATE[kind]
        class_names = class_names.split() + ["header", "site-header", "top"] * (
            kind == "header"
        )
        if kind in ("advert", "notice", "comments", "sharing") and self._semantic:
            return self._element(
                self._rng.choice([tag, "div"]), self._rng.choice(class_names), inner
            )
        return self._wrap(inner, tag, class_names)

    def _comment(self, author: str) -> str:
        byline = self._rng.choice(["", "<div><a>{}</a></div>", "<p>{}</p>"]).format(
            author
        )
        tag = self._rng.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        class_name = self._rng.choice(
            ["comment", "comment-body", "comment-content", "comment-text", ""]
        )
        inner = f"{byline}<p>{self._text(3, 100)}</p>"
        return self._element(tag, class_name if self._named else "", inner)

    def _links(self) -> str:
        links = [f"<a>{self._text(1, 8)}</a>" for _ in range(self._count(2, 8))]
        if self._chance(0.3):
            return self._rng.choice([" ", " | "]).join(links)
        return "<ul><li>" + "<li>".join(links) + "</ul>"

    def _some(self, probability: float, *kinds: str) -> str:
        selected = [kind for kind in kinds if self._chance(probability * self._clutter)]
        return "".join(map(self._furniture, self._rng.sample(selected, len(selected))))

    def _wrap(self, inner: str, tag: str, class_names: Sequence[str]) -> str:
        random_name = "".join(self._rng.choices(string.ascii_lowercase, k=6))
        class_name = (
            self._rng.choice(class_names) if self._chance(self._named) else random_name
        )
        element = self._element(
            tag if self._chance(self._semantic) else "div", class_name, inner
        )
        return self._box(element) if self._chance(0.15) else element

    def _element(self, tag: str, class_name: str, inner: str) -> str:
        suffix = (
            f"-{self._rng.choice(NEUTRAL_CLASS_NAMES)}" if self._chance(0.2) else ""
        )
        return f'<{tag} class="{class_name}{suffix}">{inner}</{tag}>'

    def _box(self, inner: str) -> str:
        if self._chance(0.1):
            return f"<table><tr><td>{inner}</td></tr></table>"
        return self._element("div", self._rng.choice(NEUTRAL_CLASS_NAMES), inner)

    def _own(self, min_words: int, max_words: int) -> str:
        return _ARTICLE_MARKER + self._text(min_words, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._rng.randrange(len(self._words))
        indices = range(start, start + self._count(min_words, max_words))
        return " ".join([self._words[index % len(self._words)] for index in indices])

    def _count(self, min_count: int, max_count: int) -> int:
        return int(
            self._rng.uniform(math.sqrt(min_count), math.sqrt(max_count + 1)) ** 2
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
