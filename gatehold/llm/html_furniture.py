"""HTML boilerplate detection: menus, notices, adverts, forms and reader comments.

Boilerplate is flagged by tag, role, name or leading text. These signals can give false positives: a
form may enclose the whole page, and the class "content-sidebar-wrap" names a layout, not a sidebar.
So a flagged element that clearly wraps the article is not boilerplate, though its children may be.
"""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from itertools import pairwise, takewhile

from gatehold.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, PARAGRAPH_TAGS, Node, Page

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright"
    " disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply respond share sidebar signup social subscribe"
    " toolbar".split()
)
# Words that indicate a site header, whose main heading is the site name rather than a headline.
SITE_HEADER_WORDS = frozenset("banner header masthead".split())
# Words after which a class name describes the layout or topic, as in "has-sidebar".
MODIFIER_WORDS = frozenset("category has no tag with without".split())

MAX_NOTICE_CHARS = 300
WHOLE_PAGE_SHARE = 0.9

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(readers?'? )?comments( ?\(\d+\))?:?|\d+ (comments?|replies|responses)"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)
_COPYRIGHT = re.compile(r"©|copyright (©|\(c\)|\d{4})", re.IGNORECASE)


class BoilerplateLevel(IntEnum):
    NONE = 0
    DOUBTFUL = 1
    CLEAR = 2


def is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def find_boilerplate(
    page: Page, chars: list[int], has_headline: list[bool]
) -> list[bool]:
    """Return whether each node is in boilerplate, given subtree text lengths and headline flags.

    A flagged element is exempt as a wrapper if it contains the headline and most of the page text.
    For ``DOUBTFUL`` elements, that comparison excludes the text of other boilerplate, and any
    heading suffices if the element covers nearly the whole page and no other text would remain.
    """
    nodes = page.nodes
    levels = _classify_nodes(page, chars, has_headline)
    unflagged_chars = chars.copy()
    has_heading = [node.tag in HEADING_TAGS for node in nodes]
    for node in reversed(nodes[1:]):
        idx, parent_idx = node.number, node.parent.number
        if not levels[idx] or (
            levels[idx] == BoilerplateLevel.DOUBTFUL and has_headline[idx]
        ):
            unflagged_chars[parent_idx] -= chars[idx] - unflagged_chars[idx]
            has_heading[parent_idx] |= has_heading[idx]
        else:
            unflagged_chars[parent_idx] -= chars[idx]

    def is_wrapper(node: Node) -> bool:
        idx = node.number
        if levels[idx] == BoilerplateLevel.CLEAR:
            return (
                has_headline[idx] and 2 * chars[idx] > chars[0] and node.tag != "header"
            )
        if has_headline[idx]:
            return 2 * unflagged_chars[idx] > unflagged_chars[0]
        covers_page = (
            chars[idx] >= WHOLE_PAGE_SHARE * chars[0] and not unflagged_chars[0]
        )
        return covers_page and has_heading[idx] and unflagged_chars[idx] < chars[idx]

    is_boilerplate = [False] * len(nodes)
    for node in nodes[1:]:
        idx, parent_idx = node.number, node.parent.number
        is_boilerplate[idx] = is_boilerplate[parent_idx] or (
            levels[idx] != BoilerplateLevel.NONE and not is_wrapper(node)
        )
    return is_boilerplate


def _classify_nodes(
    page: Page, chars: list[int], has_headline: list[bool]
) -> list[BoilerplateLevel]:
    nodes = page.nodes
    leading_texts = _find_leading_texts(page)
    levels = [BoilerplateLevel.NONE] * len(nodes)
    in_article = [False] * len(nodes)
    comment_nodes = _find_nested_articles(nodes)
    for node in nodes[1:]:
        idx = node.number
        in_article[idx] = in_article[node.parent.number] or is_article(node)
        levels[idx] = _classify_by_markup(node, in_article[idx])
        if chars[idx] and node.tag in BLOCK_TAGS and node.tag not in PARAGRAPH_TAGS:
            text_parent, text = leading_texts[idx]
            is_comment_section = (
                text_parent.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(text)
            )
            is_short_aside = chars[idx] <= MAX_NOTICE_CHARS and not in_article[idx]
            is_copyright = is_short_aside and _COPYRIGHT.match(text)
            if (
                is_comment_section or is_copyright or node in comment_nodes
            ) and not has_headline[idx]:
                levels[idx] = BoilerplateLevel.CLEAR
    return levels


def _find_leading_texts(page: Page) -> dict[int, tuple[Node, str]]:
    """Return the first non-blank text of each subtree and its parent element, by node number."""
    leading_texts: dict[int, tuple[Node, str]] = {}
    for text_parent, text in page.texts:
        node, stripped_text = text_parent, text.strip()
        while stripped_text and node and node.number not in leading_texts:
            leading_texts[node.number], node = (text_parent, stripped_text), node.parent
    return leading_texts


def _find_nested_articles(nodes: list[Node]) -> set[Node]:
    """Find sibling articles nested in another article, the HTML convention for reader comments."""
    nested, outer_end = [], 0
    for node in nodes:
        if node.tag == "article":
            if node.number < outer_end:
                nested.append(node)
            outer_end = max(outer_end, node.end)
    n_siblings = Counter(node.parent for node in nested)
    return {node for node in nested if n_siblings[node.parent] > 1}


def _classify_by_markup(node: Node, in_article: bool) -> BoilerplateLevel:
    if node.tag in BOILERPLATE_TAGS or (node.tag == "header" and not in_article):
        return BoilerplateLevel.CLEAR
    level = BoilerplateLevel.DOUBTFUL if node.tag == "form" else BoilerplateLevel.NONE
    is_custom = "-" in node.tag
    if not node.attributes and not is_custom:
        return level
    is_block = is_custom or node.tag in BLOCK_TAGS
    if is_block and node.attributes.get("role") in BOILERPLATE_ROLES:
        return BoilerplateLevel.CLEAR
    names = [node.tag] if is_custom else []
    for attribute in ("class", "id", "itemprop"):
        names += (node.attributes.get(attribute) or "").split()
    return max(
        [level, *(_classify_by_name(name, is_block, in_article) for name in names)]
    )


def _classify_by_name(name: str, is_block: bool, in_article: bool) -> BoilerplateLevel:
    """Classify an element by the words in a class, id, itemprop or custom tag name.

    Only advert words apply to inline elements, where "comment" may be part of a code listing.
    """
    lowered = map(str.lower, _NAME_WORD.findall(name))
    words = list(takewhile(lambda word: word not in MODIFIER_WORDS, lowered))
    if not is_block:
        return (
            BoilerplateLevel.NONE
            if ADVERT_WORDS.isdisjoint(words)
            else BoilerplateLevel.CLEAR
        )
    if "".join(words) in BOILERPLATE_WORDS or not (
        in_article or SITE_HEADER_WORDS.isdisjoint(words)
    ):
        return BoilerplateLevel.CLEAR
    is_unflagged = BOILERPLATE_WORDS.isdisjoint(
        [*words, *map("".join, pairwise(words))]
    )
    return BoilerplateLevel.NONE if is_unflagged else BoilerplateLevel.DOUBTFUL
