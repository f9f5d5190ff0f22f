"""Parse a web page into text blocks and select those that make up its article."""

import html
import re
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class Zone(IntEnum):
    """Classification of a block by its enclosing markup, ordered from least to most likely to be article text.

    FURNITURE is boilerplate. DOUBTFUL has both content and boilerplate markers, for example when a whole page is
    wrapped in a form or a named layout element.
    """

    FURNITURE = 0
    DOUBTFUL = 1
    UNMARKED = 2
    CONTENT = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """The text between two block-level tags, with its element `path`, zone and link character count."""

    text: str
    path: str
    zone: int
    link_chars: int

    @property
    def parent(self) -> str:
        """The path of the parent of the block's element."""
        return self.path[: self.path.rfind("/", 0, -1) + 1]

    @property
    def tag(self) -> str:
        """The tag name of the block's element."""
        return self.path[len(self.parent) : -1].partition(".")[0]

    @property
    def is_links(self) -> bool:
        """Whether the block consists mostly of link text."""
        return self.link_chars > 0.6 * len(self.text)


_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_CONTAINER = re.compile(r"(?<![^/])(?:div|main|section|td)(?:\.[^/]*)?/(?=.)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split())
_UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate or article content, respectively.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright crumbs dialog discussion disqus feedback foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion rail
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget
    """.split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Outer elements are enough to distinguish blocks. Without a cap, total path size is quadratic in the nesting depth.
_MAX_PATH_DEPTH = 24


class _Element(NamedTuple):
    tag: str
    path: str
    zone: Zone


class HtmlBlockParser:
    """A lenient, linear-time HTML parser that caches tag classifications."""

    def __init__(self):
        self._classify = lru_cache(1 << 14)(_classify)

    def blocks(self, page: str) -> list[Block]:
        """Return the blocks in page order, with character references decoded and whitespace collapsed."""
        blocks = []
        text_parts = []
        link_chars = 0
        in_link = False
        stack = [_Element("", "", Zone.UNMARKED)]
        open_counts = Counter()
        parts = [*_MARKUP.split(page), None, "/", "html", ""]
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            current = stack[-1]
            # Inline elements are tracked only if they are boilerplate; their text is excluded from the enclosing block.
            if text and (current.tag in _BLOCK_TAGS or not current.tag):
                text_parts.append(html.unescape(text))
                link_chars += len(text_parts[-1].strip()) if in_link else 0
            if tag is None:
                continue
            tag = tag.lower()
            is_block = tag in _BLOCK_TAGS
            if is_block and text_parts:
                if words := "".join(text_parts).split():
                    block_element = next(
                        e for e in reversed(stack) if e.tag in _BLOCK_TAGS or not e.tag
                    )
                    blocks.append(
                        Block(
                            " ".join(words),
                            block_element.path,
                            block_element.zone,
                            link_chars,
                        )
                    )
                text_parts, link_chars = [], 0
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()

            closes_sibling = is_block and (
                current.tag == "p"
                and tag != "br"
                or current.tag == tag in _SIBLING_CLOSED_TAGS
            )
            tag_to_close = tag if closing else current.tag if closes_sibling else None
            while open_counts[tag_to_close]:
                popped_tag = stack.pop().tag
                open_counts[popped_tag] -= 1
                if popped_tag == tag_to_close:
                    break
            if (
                not closing
                and tag not in _UNSTACKED_TAGS
                and (is_block or not attributes.endswith("/"))
            ):
                outer = stack[-1]
                name, zone = self._classify(tag, attributes, outer.zone)
                if is_block or zone < outer.zone:
                    path = (
                        f"{outer.path}{name}/"
                        if len(stack) <= _MAX_PATH_DEPTH
                        else outer.path
                    )
                    stack.append(_Element(tag, path, zone))
                    open_counts[tag] += 1
        return blocks


def select_article_blocks(
    blocks: Sequence[Block], shares: Sequence[float], n_pages: int
) -> list[Block]:
    """Select the article blocks, given the share of the host's `n_pages` pages that repeat each block.

    Articles quote each other and reuse stock phrases, so a repeated block among the article's paragraphs is dropped
    only if it occurs on nearly every page of the host. Repeated blocks elsewhere get no such allowance.
    """
    zone = max(
        (block.zone for block in blocks if not block.is_links), default=Zone.ARTICLE
    )
    zone = max(zone, Zone.DOUBTFUL)
    candidates = [
        (block, share) for block, share in zip(blocks, shares) if block.zone == zone
    ]
    if zone == Zone.ARTICLE:
        threshold = max(0.8, 8 / n_pages)
        article_blocks = [
            block
            for block, share in candidates
            if share < threshold and not (share and block.is_links)
        ]
        return article_blocks or [block for block, _ in candidates]

    # Locate the article by where most page-specific text is. Paragraphs that are siblings of the title get more weight
    # than other text, such as comments.
    title_parent = next(
        (
            block.parent
            for block, share in candidates
            if block.tag == "h1" and share < 0.8
        ),
        None,
    )
    weights = Counter()
    for block, share in candidates:
        boost = 10 if block.parent == title_parent and block.tag == "p" else 1
        weights[block.path] += (
            boost * max(len(block.text) - block.link_chars, 0) * (1.001 - share)
        )
    container = _find_main_container(weights)
    body_path = max(weights, key=weights.get, default="")

    # Baseline share: on a page that duplicates others, even the article body is repeated this often.
    body_share = min(
        (share for block, share in candidates if block.path == body_path), default=0
    )

    def is_article_block(block: Block, share: float) -> bool:
        if block.path == body_path or block.tag == "h1":
            return share < max(0.8, 3 / n_pages) or share <= body_share
        is_nearby_text = block.tag in ("p", "h2", "h3") and container.startswith(
            block.parent
        )
        return (
            (block.path.startswith(container) or is_nearby_text)
            and share <= body_share
            and not block.is_links
        )

    return [block for block, share in candidates if is_article_block(block, share)]


def _find_main_container(weights: Counter) -> str:
    """Return the path of the innermost container element whose descendants account for most of the weight."""
    totals = Counter()
    for path, weight in weights.items():
        for element in _CONTAINER.finditer(path):
            totals[path[: element.end()]] += weight
    threshold = 0.6 * weights.total()
    return max(
        (path for path, weight in totals.items() if weight > threshold),
        key=len,
        default="",
    )


def _classify(tag: str, attributes: str, outer: Zone) -> tuple[str, Zone]:
    """Return an element's path segment and zone."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = _MODIFIER.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    name = ".".join([tag, *names.replace("/", " ").split()[:1]])
    words = set(map(str.lower, _NAME_WORD.findall(names)))
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    ):
        return name, Zone.FURNITURE
    if tag == "main" or attrs.get("role") == "main":
        return name, max(outer, Zone.MAIN)

    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    is_content = (
        is_article
        or tag in ("div", "section", "td")
        and not _CONTENT_WORDS.isdisjoint(words)
    )
    has_content_context = outer >= Zone.MAIN or not _CONTENT_WORDS.isdisjoint(
        words - {"main"}
    )
    is_page_header = "header" in (tag, *words) and not has_content_context
    if (
        outer == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return name, Zone.DOUBTFUL if is_content else Zone.FURNITURE
    if is_content and outer != Zone.DOUBTFUL:
        return name, Zone.ARTICLE if is_article else max(outer, Zone.CONTENT)
    return name, outer
