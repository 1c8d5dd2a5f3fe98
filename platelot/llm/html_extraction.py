"""Extract the main text of web pages using tag path ratios (Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path from the root, and that path has far more text and
punctuation than the paths of menus, notices or comments. For each page:

1. Sum text length and punctuation per path, and convert the totals to ratios.
2. Combine the ratios into one score, weighted by content and boilerplate hints in the markup.
3. Smooth scores over the tree, so headings and lists inherit the score of sibling paragraphs.
4. Keep the blocks whose paths score close to the highest-scoring path.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from platelot.llm.batches import sliced_udf, sanitize_text
from platelot.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Block,
    Element,
    parse_blocks,
)
from platelot.schemas import TEXT

MIN_RELATIVE_SCORE = 0.5

_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؛؟।]")
# Headings that introduce reader comments or links to related articles.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|replies|responses|related (?:articles|posts|stories)"
    r"|kommentare|commentaires|comentarios)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# Score multipliers for paths in an <article>, in other content markup, and in the headline's section.
_ARTICLE_WEIGHT = 30
_CONTENT_WEIGHT = 4
_HEADLINE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, min_relative_score: float = MIN_RELATIVE_SCORE
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, one line per block in document order.

    Paths are kept if they score at least ``min_relative_score`` times the highest score, so ties are
    all kept. Character references are decoded and whitespace is collapsed. Malformed markup is
    parsed on a best-effort basis. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [
            extract_page_text(html, min_relative_score)
            for html in html_batch.to_pylist()
        ]

    extract_udf = sliced_udf(pages.sparkSession, extract_batch, TEXT)
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


@dataclass(eq=False)
class _Path:
    """Aggregated block statistics for all elements of a page that share a tag path."""

    tag: str
    parent: "_Path | None"
    weight: float
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    holders: set = field(default_factory=set)
    score: float = 0.0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text) - block.link_chars
        self.link_chars += block.link_chars
        self.punctuation += len(_PUNCTUATION.findall(block.text))
        self.holders.add(block.element.parent)

    def fused(self) -> float:
        """Return ``weight`` times the geometric mean of the path's three ratios.

        The ratios are text per block, text per parent and punctuation per parent. This favours an
        article, whose paragraphs share one parent, over comments, which each have their own.
        """
        per_parent = (
            self.chars * (self.punctuation + len(self.holders)) / len(self.holders) ** 2
        )
        return self.weight * (per_parent * self.chars / self.blocks) ** (1 / 3)


def extract_page_text(html: str, min_relative_score: float = MIN_RELATIVE_SCORE) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse_blocks(html)
    boilerplate = {
        element for element in elements if element.is_furniture
    } | _find_appendices(blocks)
    path_by_element = _build_tag_paths(
        elements, boilerplate, _find_page_wrappers(elements, blocks)
    )
    for block in blocks:
        path_by_element[block.element].add(block)
    paths = list(dict.fromkeys(path_by_element.values()))
    _smooth_scores(paths)
    threshold = min_relative_score * max(path.score for path in paths)

    lines, next_is_content = [], False
    for block in reversed(blocks):
        path = path_by_element[block.element]
        is_content_heading = (
            block.element.tag in HEADINGS and next_is_content and path.weight > 0
        )
        next_is_content = (
            path.score >= threshold and path.score > 0 and path.chars >= path.link_chars
        )
        if next_is_content or is_content_heading:
            lines.append(block.text)
    return "\n".join(reversed(lines))


def _find_appendices(blocks: list[Block]) -> set[Element]:
    """Find sections that have a heading such as "Comments" and no prose of their own."""
    sections = {
        block.element.parent
        for block in blocks
        if block.element.tag in HEADINGS and _APPENDIX_HEADING.fullmatch(block.text)
    }
    prose_parents = (
        block.element.parent for block in blocks if block.element.tag in ("p", "h1")
    )
    return {
        section
        for section in sections.difference(prose_parents)
        if section.tag in ("section", "div")
    }


def _find_page_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find elements that contain a headline and most of the page's text.

    These are not boilerplate, regardless of class, id or role. An ``h2`` counts as a headline in a
    page's only article, or in an element that contains the whole page, including its boilerplate.
    """
    char_counts: Counter = Counter()
    for block in blocks:
        if block.element.tag != "h1":
            char_counts[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
    total = char_counts[elements[0]]

    subheadings = [element for element in elements if element.tag == "h2"]
    articles = [element for element in elements if element.tag == "article"]
    headlines = [element for element in elements if element.tag in ("h1", "main")]
    if len(articles) == 1 and not articles[0].is_furniture:
        headlines += [
            heading for heading in subheadings if heading.parent is articles[0]
        ]
    boilerplate_parents = [
        element.parent for element in elements if element.is_furniture
    ]
    page_wrappers = {
        e
        for e in _with_ancestors(subheadings) & _with_ancestors(boilerplate_parents)
        if char_counts[e] == total
    }
    return page_wrappers | {
        element
        for element in _with_ancestors(headlines)
        if 2 * char_counts[element] > total
    }


def _with_ancestors(elements: list[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _build_tag_paths(
    elements: list[Element], boilerplate: set[Element], wrappers: set[Element]
) -> dict[Element, _Path]:
    """Map each element to its tag path. Boilerplate and its descendants get zero weight."""
    root, *descendants = elements
    path_by_element = {root: _Path(root.tag, None, 1)}
    path_by_key = {}
    parents = {element.parent for element in descendants}
    for element in descendants:
        parent = path_by_element[element.parent]
        if not parent.weight or element in boilerplate and element not in wrappers:
            weight = 0
        elif element.tag == "article":
            weight = _ARTICLE_WEIGHT
        else:
            weight = max(parent.weight, _CONTENT_WEIGHT if element.is_content else 1)
        # Layout regions with no class, id or role can only be distinguished by position.
        is_region = (
            element.step == "td" or element.step == "div" and element.parent is root
        )
        needs_own_path = element in wrappers or is_region and element in parents
        key = element if needs_own_path else (parent, element.step, weight)
        if key not in path_by_key:
            path_by_key[key] = _Path(element.tag, parent, weight)
        path_by_element[element] = path_by_key[key]
    return path_by_element


def _smooth_scores(paths: list[_Path]) -> None:
    """Set each path's smoothed score in place. ``paths`` must list parents before children.

    Prose scores propagate up to the enclosing section or article. A section then propagates its
    score down to its prose and tables, and an article to all its descendants.
    """
    section_by_path: dict[_Path, _Path] = {}
    for path in paths:
        parent_section = section_by_path.get(path.parent)
        in_section = parent_section and (
            path.tag in PROSE_TAGS or parent_section.tag == "article" != path.tag
        )
        section_by_path[path] = parent_section if in_section else path
    headline_sections = {
        section_by_path[path]
        for path in paths
        if path.tag == "h1" and path.chars and path.weight
    }
    section_scores: dict[_Path, float] = defaultdict(float)
    for path, section in section_by_path.items():
        if path.blocks:
            boost = (
                _HEADLINE_WEIGHT
                if section in headline_sections and path.tag != "h1"
                else 1
            )
            section_scores[section] = max(section_scores[section], boost * path.fused())
    for path, section in section_by_path.items():
        inherits_score = (
            section is not path
            or path.tag in TABLE_TAGS
            and path.parent.parent is not None
        )
        parent_score = path.parent.score if inherits_score else 0.0
        path.score = max(section_scores[path], parent_score) if path.weight else 0.0
