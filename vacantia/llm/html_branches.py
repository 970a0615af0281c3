"""Classify the branches of a page layout as main content or boilerplate by site-wide importance."""

import math
from typing import NamedTuple

from vacantia.llm.html_outline import ARTICLE, FURNITURE, HEADER

# Each additional style shifts weight from an element's children to its own presentation importance.
_ATTENUATION = 0.9
_MAX_LINK_SHARE = 0.7
# Factor by which main text is more likely inside an article element and less likely in boilerplate.
_MARKUP_ODDS = 10
_BASE_IMPORTANCE = 0.01


class Branch(NamedTuple):
    """A layout node with the style tree statistics of its element."""

    place: int
    parent: int
    kind: int
    has_headline: bool
    pages: int
    styles: int
    presentation: float
    content: float
    chars: float
    link_share: float


def _composite_importance(branches: list[Branch]) -> list[float]:
    """Combine presentation importance with the size-weighted importance of text and children."""
    chars = [branch.chars for branch in branches]
    weighted_sums = [branch.chars * branch.content for branch in branches]
    importance = [0.0] * len(branches)
    for branch in reversed(branches):
        idx = branch.place
        subtree_weight = _ATTENUATION**branch.styles
        subtree_mean = weighted_sums[idx] / chars[idx] if chars[idx] else 0.0
        importance[idx] = (
            1 - subtree_weight
        ) * branch.presentation + subtree_weight * subtree_mean
        if idx:
            chars[branch.parent] += chars[idx]
            weighted_sums[branch.parent] += chars[idx] * max(
                importance[idx], subtree_mean
            )
    return importance


def _path_to_root(branches: list[Branch], idx: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [idx]
    while path[-1]:
        path.append(branches[path[-1]].parent)
    return path


def _main_text_odds(branches: list[Branch]) -> list[float]:
    """Estimate from markup the odds that each node holds the main text.

    Boilerplate and headers get zero odds unless they contain an article element or a headline.
    """
    has_article = [branch.kind == ARTICLE or branch.has_headline for branch in branches]
    for branch in reversed(branches[1:]):
        has_article[branch.parent] |= has_article[branch.place]
    odds = [1.0]
    for branch in branches[1:]:
        parent_odds = odds[branch.parent]
        if branch.kind in (FURNITURE, HEADER):
            odds.append(min(parent_odds, has_article[branch.place] / _MARKUP_ODDS))
        elif branch.kind == ARTICLE:
            odds.append(min(parent_odds, 1) * _MARKUP_ODDS)
        else:
            odds.append(parent_odds)
    return odds


def _find_article_root(
    branches: list[Branch], main_path: list[int], is_noise: list[bool]
) -> int:
    """Return the index of the nearest article element enclosing the main text.

    Falls back to the nearest enclosing node that contains a headline, then to the root.
    """
    has_headline = [
        branch.has_headline and not is_noise[branch.place] for branch in branches
    ]
    for branch in reversed(branches[1:]):
        has_headline[branch.parent] |= has_headline[branch.place]
    articles = [idx for idx in main_path if branches[idx].kind == ARTICLE]
    return [*articles, *(idx for idx in main_path if has_headline[idx]), 0][0]


def _find_main_node(branches: list[Branch]) -> Branch | None:
    """Return the node with the most non-link text, weighted by importance and markup odds.

    Returns None if every node scores zero.
    """

    def score_branch(branch: Branch) -> float:
        non_link_chars = branch.chars * (1 - branch.link_share * _MAX_LINK_SHARE)
        return odds[branch.place] * non_link_chars * (branch.content + _BASE_IMPORTANCE)

    odds = _main_text_odds(branches)
    return max(filter(score_branch, branches), key=score_branch, default=None)


def _importance_thresholds(
    branches: list[Branch], main: Branch, threshold: float
) -> list[float]:
    """Return the minimum importance each node needs in order to be kept.

    Descendants of the main node that appear on fewer than half of its pages are exempt. They are
    not part of the template: if they do not vary, those pages are duplicates of one article.
    """
    in_main = [False]
    for branch in branches[1:]:
        in_main.append(branch.parent == main.place or in_main[branch.parent])
    exempt = (
        inside and 2 * branch.pages < main.pages
        for branch, inside in zip(branches, in_main)
    )
    return [
        -math.inf if is_exempt else threshold * main.content for is_exempt in exempt
    ]


def compute_keep_mask(branches: list[Branch], threshold: float) -> list[bool]:
    """Return whether to keep each node's text. ``branches`` must list parents before children.

    The path to the main node is never pruned. Other branches are pruned if their importance is
    below ``threshold`` times the main node's, if they are marked as boilerplate, or if they lie
    outside the article. Text that is mostly links is also dropped.
    """
    main = _find_main_node(branches)
    if main is None:
        return [False] * len(branches)
    main_path = _path_to_root(branches, main.place)
    cutoffs = _importance_thresholds(branches, main, threshold)
    main_path_set = set(main_path)
    importance = _composite_importance(branches)

    # A header next to the main text, or directly in its article element, is part of the article.
    header_parents = {
        *main_path[:2],
        *(i for i in main_path if branches[i].kind == ARTICLE),
    } - {0}
    is_noise = [False]
    for idx, branch in enumerate(branches[1:], 1):
        is_boilerplate = branch.kind == FURNITURE or (
            branch.kind == HEADER and branch.parent not in header_parents
        )
        is_pruned = idx not in main_path_set and (
            is_boilerplate or importance[idx] < cutoffs[idx]
        )
        is_noise.append(is_pruned or is_noise[branch.parent])

    article_root = _find_article_root(branches, main_path, is_noise)
    in_article = []
    mask = []
    for idx, branch in enumerate(branches):
        in_article.append(
            idx == article_root or (idx > 0 and in_article[branch.parent])
        )
        is_content = (
            branch.content >= cutoffs[idx] and branch.link_share <= _MAX_LINK_SHARE
        )
        mask.append(
            idx == main.place or (in_article[idx] and is_content and not is_noise[idx])
        )
    return mask
