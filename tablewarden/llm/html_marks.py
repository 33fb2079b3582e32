"""Penalize likely boilerplate paths based on their tags, attributes and link density.

These signals only lower a path's score. The ratios in ``html_extraction`` decide what is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence

from tablewarden.llm.html_blocks import HEADING_TAGS, Block, TagPath

# Score multipliers for boilerplate paths and for possible boilerplate paths.
FURNITURE, DOUBTFUL = 1e-4, 0.8

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table td ul".split())
# Words in a class, id or role that indicate boilerplate. The longer ones also match as prefixes.
_ROLE_WORD = re.compile(
    r"ads?|nav|navbar|(?:advert|breadcrumb|comment(?!ar)|complementary|consent|contentinfo|cookie"
    r"|footer|masthead|modal|navigation|newsletter|pagination|popup|promo|sidebar|sponsor"
    r"|subscribe|widget)\w*"
)
# Words that indicate boilerplate but are also common in an article's section titles.
_TOPIC_WORD = re.compile(
    r"banner|header|menu|notice|related|replies|reply|share|social"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" describe the layout around an element, not the element.
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post)[-_]*header", re.IGNORECASE)


def compute_path_trust(
    paths: Sequence[TagPath],
    blocks: Sequence[Block],
    article_paths: Collection[TagPath],
    content_ancestors: Collection[TagPath],
) -> dict[TagPath, float]:
    """Return each path's score multiplier: the minimum over the path and its ancestors.

    Paths in ``content_ancestors`` enclose the content, so their own names incur no penalty.
    """
    titles: dict[TagPath, str] = {}
    for block in blocks:
        if block.path.tag in HEADING_TAGS:
            titles.setdefault(block.path.parent, block.text)
    local_trust = {
        path: (
            1.0
            if path in content_ancestors
            else _score_names(path, path.parent in article_paths, titles.get(path))
        )
        for path in paths
    }
    local_trust.update(
        dict.fromkeys(
            _find_menus(paths, blocks, local_trust).difference(content_ancestors),
            FURNITURE,
        )
    )
    trust = {}
    for path in paths:
        trust[path] = min(local_trust[path], trust.get(path.parent, 1.0))
    return trust


def _tokenize_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", names))]


def _is_boilerplate_word(word: str) -> bool:
    return bool(_ROLE_WORD.fullmatch(word) or _TOPIC_WORD.fullmatch(word))


def _score_names(path: TagPath, in_article: bool, title: str | None) -> float:
    signals = {path.tag} & _BOILERPLATE_TAGS
    if path.names:
        signals.update(filter(_is_boilerplate_word, _tokenize_names(path.names)))
    if in_article or _ARTICLE_HEADER.search(path.names):
        signals.discard("header")
    # A nested article is a comment or a teaser.
    if signals or (in_article and path.tag == "article"):
        return FURNITURE
    return (
        _score_anchor(_tokenize_names(path.anchor), path.tag, title)
        if path.anchor
        else 1.0
    )


def _score_anchor(words: Sequence[str], tag: str, title: str | None) -> float:
    """Score an element id, which may name a role but is just as often a section title slug."""
    if not any(map(_is_boilerplate_word, words)):
        return 1.0
    is_title_slug = set(words) <= set(_tokenize_names(title or "")) and not all(
        map(_is_boilerplate_word, words)
    )
    is_topic = tag == "section" and not any(map(_ROLE_WORD.fullmatch, words))
    return (
        DOUBTFUL
        if (is_title_slug or is_topic) and not _is_boilerplate_word(words[-1])
        else FURNITURE
    )


def _find_menus(
    paths: Sequence[TagPath], blocks: Sequence[Block], trust: dict[TagPath, float]
) -> set[TagPath]:
    """Return the containers that are mostly link text from multiple blocks, searching bottom-up.

    Known boilerplate doesn't count towards its parent. A container with only menus and headings is
    itself a menu, since the headings label those menus. An ``h1`` is never a menu heading.
    """
    link_surplus = Counter()
    link_blocks = Counter()
    body_blocks = Counter()
    menu_counts = Counter()
    menus = set()
    for path, text, unlinked in blocks:
        body_blocks[path] += path.tag == "h1" or path.tag not in HEADING_TAGS
        if path.tag != "h1":
            link_surplus[path] += len(text) - 2 * len(unlinked)
            link_blocks[path] += len(unlinked) < len(text)
    for path in reversed(paths[1:]):
        if path.tag == "table" and link_blocks[path] < body_blocks[path]:
            # A table with link-free cells is a data table, regardless of link density.
            link_surplus[path] = link_blocks[path] = 0
        mostly_links = link_surplus[path] > 0 and link_blocks[path] > 1
        if path.tag in _LINK_CONTAINER_TAGS and (
            mostly_links or (menu_counts[path] and not body_blocks[path])
        ):
            menus.add(path)
            menu_counts[path.parent] += 1
        elif trust[path] > FURNITURE:
            for counter in (link_surplus, link_blocks, body_blocks, menu_counts):
                counter[path.parent] += counter[path]
    return menus
