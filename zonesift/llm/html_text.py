"""Main-content extraction from web pages using tag-path ratios (Wu et al., 2013 and 2016).

An article's paragraphs share the same tag path from the root, and that path has a lot of text and punctuation in
few nodes. Text length and punctuation are therefore aggregated per path, and their ratios fused into one score.
Scores are then smoothed over neighbouring paths, which boosts the headings and lists between paragraphs, and paths
that score close to the page's maximum are kept. Each page is processed independently, so no shuffle is needed.

Only boilerplate identified by HTML semantics, such as ``nav``, ``footer`` and hidden elements, is excluded up front.
Class and id names only adjust a path's weight, so strong ratios can outweigh a misleading class.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from zonesift.llm.html_blocks import (
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    INVISIBLE,
    LAYOUT_WORDS,
    PROSE_TAGS,
    Page,
)
from zonesift.llm.text import text_or_empty

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؛؟।]")

# Weight multiplier for each landmark that encloses a path: an article, the main content, a headline's container.
_LANDMARK_WEIGHT = 3
# Penalty multipliers for each boilerplate word along a path: a regular word, a layout word, and an id hint.
_FURNITURE_WEIGHT = 0.05
_LAYOUT_WEIGHT = 0.2
_HINT_WEIGHT = 0.6
# Minimum score for a penalized path, even if it is the page's best. Roughly the score of a three-word sentence.
_MIN_PENALIZED_SCORE = 5
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Name tokens that identify the main content on pages without landmarks.
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Words and tags indicating that "header" refers to an article, section or table header, not the site header.
_INNER_HEADER_CONTEXTS = {
    "article",
    "entry",
    "post",
    "section",
    "story",
    "th",
    "thead",
    "tr",
} | HEADING_TAGS - {"h1"}
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)"
)
# Decay factors for propagating a score through a grouping element, and to text directly inside one.
_THROUGH_GROUP, _TO_BARE_TEXT = 0.6, 0.5
# Weight of a path's own score in its smoothed score.
_OWN_SCORE_WEIGHT = 0.25


@dataclass(slots=True, eq=False)
class _Path:
    """A tag path with aggregate statistics for its text blocks. ``is_box`` marks a container of multiple blocks."""

    tag: str
    parent: "_Path | None"
    is_box: bool
    is_furniture: bool
    landmarks: dict[str, "_Path"]
    doubts: dict[str, float]
    blocks: int = 0
    boxes: set[int] = field(default_factory=set)
    length: int = 0
    linked: int = 0
    punctuation: int = 0
    nearby: float = 0.0
    best_below: float = 0.0

    @property
    def passes(self) -> float:
        return (
            1.0
            if self.tag in PROSE_TAGS or self.tag in ("section", "td")
            else _THROUGH_GROUP
        )

    @property
    def weight(self) -> float:
        return (
            0
            if self.is_furniture
            else _LANDMARK_WEIGHT ** len(self.landmarks)
            * math.prod(self.doubts.values())
        )

    @property
    def fused(self) -> float:
        """The geometric mean of non-link text length and punctuation count, each per block and per container."""
        if self.is_furniture or not self.blocks:
            return 0.0
        return ((self.length - self.linked) * (self.punctuation + 1)) ** 0.5 / (
            self.blocks * len(self.boxes)
        ) ** 0.25


def _subtree_sums(page: Page, values: Iterable[int]) -> list[int]:
    """Return the sum of ``values`` over each element and all of its descendants."""
    sums = [*values]
    for idx in range(len(sums) - 1, 0, -1):
        sums[page.elements[idx].parent] += sums[idx]
    return sums


def _find_nearest_containers(page: Page) -> list[int]:
    """Return the index of each element's nearest container, which may be the element itself."""
    direct_counts = Counter(block.element for block in page.blocks)
    containers = [0]
    block_counts = _subtree_sums(
        page, (direct_counts[idx] for idx in range(len(page.elements)))
    )
    for idx, (tag, _, parent, _) in enumerate(page.elements[1:], 1):
        is_container = (
            tag in ("article", "main")
            or block_counts[idx] > 1
            and tag not in PROSE_TAGS
            and tag != "header"
        )
        containers.append(idx if is_container else containers[parent])
    return containers


def _find_article_wrappers(page: Page) -> set[int]:
    """Return the indices of the elements that wrap the article, regardless of their names.

    A wrapper contains ``main``, or a headline and most of the text, or is a form with boilerplate and nearly all text.
    """
    lengths = [0] * len(page.elements)
    for text, link_length, element_idx in page.blocks:
        lengths[element_idx] += (
            0 if page.elements[element_idx].tag == "h1" else len(text) - link_length
        )
    lengths = _subtree_sums(page, lengths)
    main_counts = _subtree_sums(page, (tag == "main" for tag, *_ in page.elements))
    h1_counts = _subtree_sums(page, (tag == "h1" for tag, *_ in page.elements))
    boilerplate_counts = _subtree_sums(
        page,
        (
            tag in BOILERPLATE_WORDS or bool(names & BOILERPLATE_WORDS)
            for tag, names, *_ in page.elements
        ),
    )
    return {
        idx
        for idx, (tag, *_) in enumerate(page.elements)
        if main_counts[idx]
        or (h1_counts[idx] and tag != "header" and lengths[idx] > 0.5 * lengths[0])
        or (
            boilerplate_counts[idx] > 1
            and tag == "form"
            and lengths[idx] > 0.98 * lengths[0]
        )
    }


def _find_comment_elements(page: Page) -> set[int]:
    """Return the indices of the elements in comment sections, detected by their headings.

    This covers an element that starts with such a heading, and the heading's following siblings up to the next
    heading of the same or a higher level.
    """
    headings = (
        block
        for block in page.blocks
        if page.elements[block.element].tag in HEADING_TAGS - {"h1"}
    )
    comments = {
        element_idx
        for text, _, element_idx in headings
        if _COMMENTS_HEADING.fullmatch(text.lower())
    }
    open_headings = {}
    for idx, (tag, _, parent, _) in enumerate(page.elements if comments else ()):
        if idx in comments:
            open_headings[parent] = tag
            comments.add(parent if parent == idx - 1 else idx)
        elif parent in open_headings:
            if tag in HEADING_TAGS and tag <= open_headings[parent]:
                del open_headings[parent]
            else:
                comments.add(idx)
    return comments


def _strongest_penalty(words: set[str], hints: set[str]) -> dict[str, float]:
    """Return ``{word: weight}`` for the word that penalizes an element most, or an empty dict if there is none."""
    weights = [
        (
            (
                _FURNITURE_WEIGHT
                if word in BOILERPLATE_WORDS - LAYOUT_WORDS
                else _LAYOUT_WEIGHT
            ),
            word,
        )
        for word in words
    ]
    return {
        word: weight
        for weight, word in sorted(
            [*weights, *((_HINT_WEIGHT, f"#{word}") for word in hints)]
        )[:1]
    }


def _aggregate_paths(page: Page) -> list[_Path]:
    """Return each element's tag path. Grouping elements are keyed by their names, unnamed containers by position.

    Inside a landmark, names unique to one single-block wrapper are ignored because they may be auto-generated.
    """
    containers = _find_nearest_containers(page)
    wrappers = _find_article_wrappers(page)
    comments = _find_comment_elements(page)
    h1_counts = _subtree_sums(page, (tag == "h1" for tag, *_ in page.elements))
    h1_containers = {
        containers[idx]
        for idx, element in enumerate(page.elements)
        if element.tag == "h1"
    }
    paths = [_Path("body", None, True, False, {}, {})]
    paths_by_key = {}
    name_counts = Counter(element.names for element in page.elements)
    for idx, (tag, names, parent, hints) in enumerate(page.elements[1:], 1):
        parent_path = paths[parent]
        is_container = containers[idx] == idx
        words = {tag, *names}
        in_main = (
            "main" in parent_path.landmarks
            and parent_path.landmarks["main"].tag == "main"
        )
        if (
            words & _INNER_HEADER_CONTEXTS
            or "article" in parent_path.landmarks
            or in_main
            and h1_counts[idx] == h1_counts[0] == 1
        ):
            words.discard("header")
        is_boilerplate = parent_path.is_furniture
        penalties = parent_path.doubts
        if idx not in wrappers:
            is_boilerplate = (
                is_boilerplate or INVISIBLE in names or tag in words & _BOILERPLATE_TAGS
            )
            # A nested article is often a comment or a teaser.
            marks = (
                words & BOILERPLATE_WORDS
                | {"article"} & {tag} & parent_path.landmarks.keys()
            )
            penalties = penalties | _strongest_penalty(
                marks | {"comments"} if idx in comments else marks,
                hints & BOILERPLATE_WORDS,
            )
        if not is_container and parent_path.landmarks and name_counts[names] == 1:
            names = frozenset()
        label = (
            None
            if tag in PROSE_TAGS
            else names or is_container and tag != "section" and idx
        )
        key = (
            parent_path,
            tag,
            label,
            is_container,
            is_boilerplate,
            idx in h1_containers,
            *penalties,
        )
        if key not in paths_by_key:
            paths_by_key[key] = path = _Path(
                tag,
                parent_path,
                is_container,
                is_boilerplate,
                dict(parent_path.landmarks),
                penalties,
            )
            if tag in ("article", "main"):
                path.landmarks[tag] = path
            if idx in h1_containers:
                path.landmarks["headline"] = path
            if is_container and not path.landmarks and names & _CONTENT_NAMES:
                path.landmarks["main"] = path
        paths.append(paths_by_key[key])

    for text, link_length, element_idx in page.blocks:
        path = paths[element_idx]
        path.blocks += 1
        path.boxes.add(containers[element_idx])
        path.length += len(text)
        path.linked += link_length
        path.punctuation += len(_PUNCTUATION.findall(text))
    return paths


def _smooth_path_scores(paths: list[_Path]) -> dict[_Path, float]:
    """Return the smoothed score of each path that has text.

    Scores propagate up through sections to the enclosing container and article, then back down.
    """
    for path in reversed(paths):
        path.nearby = max(
            path.nearby, path.best_below if path.tag == "article" else 0.0, path.fused
        )
        if parent := path.parent:
            penalty_factor = math.prod(path.doubts.values()) / math.prod(
                parent.doubts.values()
            )
            parent.best_below = max(
                parent.best_below,
                penalty_factor * path.best_below,
                penalty_factor * path.nearby,
            )
            if not path.is_box or path.tag == "section":
                parent.nearby = max(
                    parent.nearby,
                    penalty_factor
                    * path.nearby
                    * (1.0 if path.blocks else path.passes),
                )
    scores = {}
    for path in paths:
        # The root propagates its score only to direct children that are prose elements.
        inherited_score = (
            path.parent.nearby
            if path.parent and (path.parent.parent or path.tag in PROSE_TAGS)
            else 0.0
        )
        path.nearby = max(path.nearby, inherited_score * path.passes)
        if path.blocks:
            context_score = (
                path.nearby
                if path.is_box or path.passes == 1
                else max(path.fused, inherited_score * _TO_BARE_TEXT)
            )
            non_link_ratio = 1 - path.linked / path.length
            if path.tag == "h1" and "headline" in path.landmarks:
                context_score = max(
                    context_score, path.landmarks["headline"].best_below
                )
                non_link_ratio = 1
            scores[path] = (
                (
                    _OWN_SCORE_WEIGHT * path.fused
                    + (1 - _OWN_SCORE_WEIGHT) * context_score
                )
                * path.weight
                * non_link_ratio
            )
    return scores


def extract_main_text(markup: str, threshold: float = 0.4) -> str:
    """Extract the blocks whose paths score at least ``threshold`` times the best, plus headings directly above them."""
    page = Page(markup)
    paths = _aggregate_paths(page)
    scores = _smooth_path_scores([*dict.fromkeys(paths)])
    cutoff = threshold * max(
        (min(score, path.fused * path.weight) for path, score in scores.items()),
        default=0.0,
    )
    lines, next_is_content = [], False
    for text, link_length, element_idx in reversed(page.blocks):
        if not (path := paths[element_idx]).is_furniture:
            min_score = max(cutoff, _MIN_PENALIZED_SCORE) if path.doubts else cutoff
            is_content_heading = (
                next_is_content
                and path.tag in HEADING_TAGS
                and not link_length
                and "comments" not in path.doubts
            )
            if next_is_content := is_content_heading or scores[path] >= min_score > 0:
                lines.append(text)
    return "\n".join(reversed(lines))


def extract_text(
    pages: DataFrame, html: str = "html", text: str = "text", threshold: float = 0.4
) -> DataFrame:
    """Add a ``text`` column with the main content of each full page, one block per line in document order.

    Entities are decoded, whitespace within a block is collapsed to single spaces, and ``<br>`` ends a block. Null
    or empty pages and pages without an article produce an empty string. Malformed markup is parsed on a best-effort
    basis. Tied paths are all kept. No rows are dropped, and empty input produces empty output. An existing column
    with the output name is overwritten, and all other columns are preserved.
    """

    @arrow_udf(StringType())
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_main_text(markup.as_py(), threshold) for markup in batch],
                pa.string(),
            )

    return pages.withColumn(text, extract_text_udf(text_or_empty(html)))
