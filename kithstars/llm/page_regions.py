"""Separate article content from other variable page regions, such as ads, menus and comments."""

import re
from collections.abc import Iterable
from functools import lru_cache

from kithstars.llm.page_trees import CONTAINER_TAGS, Node

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select object video audio canvas".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer hidden masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page rather than the element.
MODIFIER_WORDS = frozenset("has no with without tag category".split())

# Classification thresholds: the share of the page's non-link text that makes an element the
# article, and the link density that makes it a menu.
ARTICLE_SHARE = 0.75
MENU_SHARE = 0.7


@lru_cache(maxsize=256)
def furniture_of(tree: tuple[Node, ...]) -> tuple[list[bool], list[bool]]:
    """Return two masks: boilerplate nodes, and nodes inside an explicitly marked-up article."""
    # An element that wraps the main content is not marked as boilerplate by its own tag or hints.
    contains_headline = [node.tag == "h1" for node in tree]
    contains_main = [node.tag == "main" for node in tree]
    for index in range(len(tree) - 1, 0, -1):
        parent, tag, _ = tree[index]
        contains_main[index] |= tag == "article" and contains_headline[index]
        contains_headline[parent] |= contains_headline[index]
        contains_main[parent] |= contains_main[index] and tree[parent].tag != "aside"
    is_boilerplate, in_article = [False], [False]
    for node, is_wrapper in zip(tree[1:], contains_main[1:]):
        keywords = _extract_hint_keywords(node.hints)
        is_header = not in_article[node.parent] and (
            node.tag == "header" or "header" in keywords
        )
        has_boilerplate_marker = (
            node.tag in BOILERPLATE_TAGS
            or is_header
            or bool(keywords & BOILERPLATE_WORDS)
        )
        is_boilerplate.append(
            is_boilerplate[node.parent] or has_boilerplate_marker and not is_wrapper
        )
        in_article.append(
            in_article[node.parent]
            or node.tag == "article"
            or "articlebody" in keywords
        )
    return is_boilerplate, in_article


def classify_content_nodes(
    tree: tuple[Node, ...], text_counts: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the template or page nodes that belong to the article.

    ``text_counts`` holds tuples of node index, variable-text character count, and how many of those
    characters are link text. Explicit ``article`` markup is used if it contains enough of the
    non-link text. Otherwise the article is the deepest container with most of the non-link text,
    excluding its menus and including any preceding headline.
    """
    in_article = furniture_of(tree)[1]
    chars = [0] * len(tree)
    link_chars = [0] * len(tree)
    for node, n_chars, n_link_chars in text_counts:
        chars[node] += n_chars
        link_chars[node] += n_link_chars
    article_chars = sum(
        n - n_linked
        for n, n_linked, inside in zip(chars, link_chars, in_article)
        if inside
    )
    for index in range(len(tree) - 1, 0, -1):
        chars[tree[index].parent] += chars[index]
        link_chars[tree[index].parent] += link_chars[index]
    non_link_chars = chars[0] - link_chars[0]
    if article_chars > (1 - ARTICLE_SHARE) * non_link_chars:
        return in_article

    content_root = 0
    paragraph_parents = {
        node.parent for node, n in zip(tree, chars) if node.tag == "p" and n
    }
    for index, node in enumerate(tree):
        is_subsection = (
            node.tag == "section"
            or content_root in paragraph_parents
            and content_root > 0
        )
        if (
            node.parent == content_root
            and node.tag in CONTAINER_TAGS
            and not is_subsection
        ):
            if chars[index] - link_chars[index] > ARTICLE_SHARE * non_link_chars:
                content_root = index
    is_content = [False] * len(tree)
    for index, node in enumerate(tree):
        is_menu = (
            node.tag not in ("p", "h1")
            and link_chars[index] > MENU_SHARE * chars[index]
        )
        is_content[index] = (
            index == content_root
            or index > 0
            and is_content[node.parent]
            and not is_menu
        )
    return [
        is_content[i] or node.tag == "h1" and i < content_root
        for i, node in enumerate(tree)
    ]


def _extract_hint_keywords(hints: str) -> set[str]:
    split_hints = [re.split("[_-]+", hint) for hint in hints.split()]
    return {
        word
        for words in split_hints
        if MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }
