"""Extract a page's main text by tag-path ratios (based on Wu et al., 2013).

An article's blocks share a few tag paths with long, punctuated text. Text length and punctuation
counts are summed per path, smoothed over nearby paths and combined into one score. Blocks on paths
that score above a threshold are extracted as content.
"""

from __future__ import annotations

import math
import re
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import with_computed_columns
from tablewarden.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks
from tablewarden.llm.html_marks import FURNITURE, compute_path_trust

# Minimum score for a content path, as a fraction of the best path's score.
THRESHOLD = 0.6
# Smoothing decay factors for one step within body text, and for one step across a container
# boundary.
WITHIN_PROSE, ACROSS_EDGE = 0.99, 0.3
# Weights for text outside the page's marked content region, keyed by the tag that marks it.
OUTSIDE_WEIGHTS = {"article": 0.02, "main": 0.02, "h1": 0.15}

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।؟،]")
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table th tr ul".split()
)
# Blocks that sites put in dedicated wrappers for styling or scrolling.
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure pre table".split())
# Containers that can have arbitrary class names or ids even when they hold the main content.
_NEUTRAL_TAGS = frozenset("article body center div main section table td tr".split())

# A path with its child-to-parent and parent-to-child decay factors.
SmoothingStep = tuple[TagPath, float, float]


def extract_text(
    pages_df: DataFrame, html: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Blocks are joined with a newline in document order. A path is content if it scores at least
    ``threshold`` times the best score, so tied paths are treated alike. Null, empty and
    boilerplate-only pages produce empty text. Pages of any length or depth are parsed in full, and
    invalid UTF-8 is replaced with U+FFFD. Each input row produces one output row, including
    duplicates. Other columns are preserved unless an output column overwrites them.
    """

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        texts = pa.array(
            [extract_main_text(page or "", threshold) for page in batch.to_pylist()],
            "string",
        )
        return [texts, pc.utf8_length(texts).cast(pa.int64())]

    return with_computed_columns(
        pages_df, F.make_valid_utf8(html), "text string, n_chars long", extract_batch
    )


def extract_main_text(html: str, threshold: float) -> str:
    """Return the text of the blocks on a page's content paths, joined with newlines."""
    paths, blocks = parse_blocks(html)
    article_paths = _select_subtrees(paths, lambda path: path.tag == "article")
    lengths = _lengths(paths, blocks)
    h1_container = _find_heading_container(paths, lengths)
    trust = compute_path_trust(
        paths,
        blocks,
        article_paths,
        _find_content_ancestors(paths, h1_container, lengths),
    )
    weights = _compute_path_weights(paths, blocks, trust, article_paths, h1_container)
    scores = score_paths(blocks, weights, _steps(paths, blocks, article_paths, lengths))
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path for path, score in scores.items() if score * trust[path] >= min_score
    }
    return "\n".join(block.text for block in blocks if block.path in content_paths)


def score_paths(
    blocks: Sequence[Block],
    weights: dict[TagPath, float],
    steps: Sequence[SmoothingStep],
) -> dict[TagPath, float]:
    """Score each block's path as the geometric mean of its weighted, smoothed metrics."""
    if not (metrics := _compute_path_metrics(blocks, weights)):
        return {}
    smoothed = [
        _smooth(steps, dict(zip(metrics, values))) for values in zip(*metrics.values())
    ]
    return {
        path: math.prod(values[path] for values in smoothed) ** (1 / len(smoothed))
        for path in {block.path for block in blocks}
    }


def _select_subtrees(
    paths: Sequence[TagPath], predicate: Callable[[TagPath], bool]
) -> set[TagPath]:
    """Return the paths that match ``predicate``, and all their descendants."""
    selected = set()
    for path in paths:
        if path.parent in selected or predicate(path):
            selected.add(path)
    return selected


def _iter_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _lengths(paths: Sequence[TagPath], blocks: Sequence[Block]) -> Counter[TagPath]:
    """Return the text length of each path's subtree, excluding links and ``h1`` headings."""
    lengths = Counter()
    for block in blocks:
        lengths[block.path] += 0 if block.path.tag == "h1" else len(block.unlinked)
    for path in reversed(paths[1:]):
        lengths[path.parent] += lengths[path]
    return lengths


def _find_heading_container(
    paths: Sequence[TagPath], lengths: Counter[TagPath]
) -> TagPath | None:
    """Find each ``h1``'s nearest container with other text, and return the one with most text."""
    nearest = {}
    for path in paths:
        nearest[path] = path if lengths[path] else nearest.get(path.parent)
    candidates = (nearest[path] for path in paths if path.tag == "h1")
    return max(filter(None, candidates), key=lengths.get, default=None)


def _find_content_ancestors(
    paths: Sequence[TagPath], h1_container: TagPath | None, lengths: Counter[TagPath]
) -> set[TagPath]:
    """Return the paths that enclose the content, which aren't boilerplate whatever their names.

    These lead to the ``main`` element, or to an ``h1`` container with most of the page's text. Some
    sites wrap the whole page in a form, so a form around the ``h1`` container is always included.
    """
    ancestors = set(
        _iter_ancestors(next((path for path in paths if path.tag == "main"), None))
    )
    has_most_text = 2 * lengths[h1_container] > lengths[paths[0]]
    for path in _iter_ancestors(h1_container):
        if path.tag == "form" or (has_most_text and path.tag in _NEUTRAL_TAGS):
            ancestors.add(path)
    return ancestors


def _compute_path_weights(
    paths: Sequence[TagPath],
    blocks: Sequence[Block],
    trust: dict[TagPath, float],
    article_paths: set[TagPath],
    h1_container: TagPath | None,
) -> dict[TagPath, float]:
    """Return a weight for each path that has non-link text."""
    weights = {block.path: trust[block.path] for block in blocks if block.unlinked}
    trusted_paths = {path for path, weight in weights.items() if weight > FURNITURE}
    regions = {
        "article": article_paths,
        "main": _select_subtrees(paths, lambda path: path.tag == "main"),
        "h1": _select_subtrees(paths, lambda path: path is h1_container),
    }
    for tag, region_paths in regions.items():
        if not region_paths.isdisjoint(trusted_paths):
            for path in weights.keys() - region_paths:
                weights[path] *= OUTSIDE_WEIGHTS[tag]
    return weights


def _compute_path_metrics(
    blocks: Sequence[Block], weights: dict[TagPath, float]
) -> dict[TagPath, tuple[float, ...]]:
    """Return each path's weighted text length and punctuation count, per container and per block.

    An article has many blocks in one container, whereas comments and teasers have few in each.
    Link text is excluded.
    """
    blocks_by_path: dict[TagPath, list[Block]] = {}
    for block in blocks:
        if block.path in weights:
            blocks_by_path.setdefault(block.path, []).append(block)
    metrics = {}
    for path, path_blocks in blocks_by_path.items():
        unlinked = "".join(block.unlinked for block in path_blocks)
        totals = len(unlinked), 1 + len(_PUNCTUATION.findall(unlinked))
        # Add one to the block count so a single outlier can't give its path the highest ratios.
        counts = (path.parent or path).elements, len(path_blocks) + 1
        metrics[path] = tuple(
            weights[path] * total / n for total in totals for n in counts
        )
    return metrics


def _steps(
    paths: Sequence[TagPath],
    blocks: Sequence[Block],
    article_paths: set[TagPath],
    lengths: Counter[TagPath],
) -> list[SmoothingStep]:
    wrappers = _find_prose_wrappers(paths, blocks, lengths)
    content_paths = _select_subtrees(
        paths, lambda path: path in wrappers or path.parent in article_paths
    )
    h1_parents = {path.parent for path in paths if path.tag == "h1"}
    return [
        (
            path,
            *_get_decay_factors(path, path in content_paths, path.parent in h1_parents),
        )
        for path in paths[1:]
    ]


def _find_prose_wrappers(
    paths: Sequence[TagPath], blocks: Sequence[Block], lengths: Counter[TagPath]
) -> set[TagPath]:
    """Return the containers that are part of their parent's body text, regardless of their names.

    These lie between the parent's headings, paragraphs and the child with most of its text, or are
    siblings of those that wrap embedded content.
    """
    start_indices = {}
    prose_indices = defaultdict(list)
    for index, block in enumerate(blocks):
        start_indices.setdefault(block.path, index)
        if block.path.tag == "p" or block.path.tag in HEADING_TAGS:
            prose_indices[block.path.parent].append(index)
    embedded_paths = {path for path in paths if path.tag in _EMBEDDED_CONTENT_TAGS}
    for path in reversed(paths[1:]):
        if path in start_indices:
            start_indices[path.parent] = min(
                start_indices[path], start_indices.get(path.parent, len(blocks))
            )
        if path.parent in prose_indices and 2 * lengths[path] > lengths[path.parent]:
            insort(prose_indices[path.parent], start_indices[path])
        elif path in embedded_paths and path.parent not in prose_indices:
            embedded_paths.add(path.parent)
    return {
        path
        for path, start in start_indices.items()
        if path.parent is not paths[0]
        and (sibling_indices := prose_indices.get(path.parent))
        if sibling_indices[0] < start < sibling_indices[-1] or path in embedded_paths
    }


def _get_decay_factors(
    path: TagPath, in_content: bool, parent_has_h1: bool
) -> tuple[float, float]:
    """Return a path's child-to-parent and parent-to-child decay factors."""
    if path.tag == "h1":
        # A title is often a sibling of the body text's container rather than a child.
        return WITHIN_PROSE, WITHIN_PROSE / ACROSS_EDGE
    is_repeated_leaf = path.is_leaf and path.elements > path.parent.elements
    is_subsection = (
        path.tag == "section"
        and not path.names
        and (parent_has_h1 or path.parent.parent)
    )
    if path.tag in _PROSE_TAGS or is_repeated_leaf or is_subsection or in_content:
        return WITHIN_PROSE, WITHIN_PROSE
    upward_decay = WITHIN_PROSE if parent_has_h1 and path.parent.parent else ACROSS_EDGE
    return upward_decay, WITHIN_PROSE if path.tag == "td" else ACROSS_EDGE


def _smooth(
    steps: Sequence[SmoothingStep], values: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Normalize a metric by its maximum, and propagate it through the path tree with decay.

    This lets a heading or list inherit the value of its sibling paragraphs.
    """
    max_value = max(values.values())
    smoothed = defaultdict(
        float, {path: value / max_value for path, value in values.items()}
    )
    for path, upward_decay, _ in reversed(steps):
        smoothed[path.parent] = max(
            smoothed[path.parent], upward_decay * smoothed[path]
        )
    for path, _, downward_decay in steps:
        smoothed[path] = max(
            smoothed[path], min(downward_decay * smoothed[path.parent], 1)
        )
    return smoothed
