"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path whose text blocks are long and punctuated. For each page:

1. Compute each path's average number of non-link characters and punctuation marks per block.
2. Combine the two ratios with the text length, proximity to the title, and a weight derived from the markup.
3. Smooth the scores over the tree, so headings, lists and quotes inherit the score of neighbouring paragraphs.
4. Keep the text of paths that score at least a given fraction of the page's highest score.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from blotter.llm.batches import (
    split_columns_by_bytes,
    limit_arrow_batch_size,
    decode_strings,
)
from blotter.llm.html_blocks import (
    HEADING_TAGS,
    TagPath,
    TextNode,
    is_inline,
    parse_page,
)
from blotter.llm.tables import read_corpus_table

THRESHOLD = 0.25

# Sentence punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = ".,;:!?،؟।、。，；：！？"
# Tags and class, id or role words that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer menu nav".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer footer hidden masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Suffixes that form compound boilerplate names, such as "adbox" or "commentlist".
_CONTAINER_NAMES = "area bar block box container links list posts section slot unit wrap wrapper".split()
_BOILERPLATE_NAMES |= {
    name + container for name in _BOILERPLATE_NAMES for container in _CONTAINER_NAMES
}
# Names that identify the article on pages without a semantic tag for it.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Layout tags split a page into regions; landmark tags mark its title or main content.
_LAYOUT_TAGS = set("article div form header main section td".split())
_LANDMARK_TAGS = {"h1", "main"}
# Tags that articles often place in their own wrapper <div>.
_RICH_CONTENT_TAGS = set("blockquote figure pre table".split())
# Fraction of a score that propagates across a layout region boundary, and the boost for scores reaching the title.
_CROSS_REGION_WEIGHT = 0.1
_TITLE_BOOST = 30
# Lower bound on the proximity weight, however many regions separate the text from the title.
_FAR_FROM_TITLE_WEIGHT = 0.01
# A heading with fewer characters of nearby text than this is more likely the site name than an article title.
_TITLED_TEXT_CHARS = 200


@dataclass
class _PathStats:
    """Text statistics for a path's own blocks and for its subtree."""

    blocks: set[int] = field(default_factory=set)
    characters: int = 0
    punctuation: int = 0
    link_characters: int = 0
    characters_below: int = 0
    has_landmark: bool = False


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row.

    ``text`` contains the article's blocks in document order, with character references decoded and whitespace
    collapsed. Pages are processed independently, so there is no shuffle and large sites cause no skew.

    Null or empty HTML and pages without an article yield an empty string. Pages of any length or nesting depth are
    parsed in full, even if the HTML is truncated. Tied paths are all kept. Rows with null ids or URLs and duplicate
    rows are preserved, extra columns are ignored, and empty input yields empty output.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in split_columns_by_bytes(columns):
            yield pa.array(
                [extract_page_text(html, threshold) for html in decode_strings(column)],
                pa.string(),
            )

    texts = pages.select(
        "page_id", "url", extract(col("html").cast("string")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of paths whose smoothed score is at least ``threshold`` times the highest score."""
    paths, nodes = parse_page(html)
    path_stats = _compute_path_stats(paths, nodes)
    weights = _markup_weights(paths, path_stats)
    edge_weights = _propagation_weights(paths)
    title_proximity = _smooth_scores(
        {path: weights[path] * (path.tag == "h1") for path in paths}, edge_weights
    )
    has_title = any(
        title_proximity[path] >= _CROSS_REGION_WEIGHT
        and path_stats[path].characters >= _TITLED_TEXT_CHARS
        for path in paths
    )
    min_proximity = _FAR_FROM_TITLE_WEIGHT if has_title else 1
    raw_scores = {
        path: weights[path]
        * max(title_proximity[path], min_proximity)
        * _content_score(path_stats[path])
        for path in paths
    }
    scores = _smooth_scores(raw_scores, edge_weights)
    min_score = threshold * max(scores.values())
    is_content: dict[TagPath, bool] = {}
    for path in paths:
        if is_inline(path.tag):
            is_content[path] = is_content[path.parent] and weights[path] > 0
        else:
            score = (
                scores[path]
                * weights[path]
                * _link_density_weight(path, path_stats[path])
            )
            is_content[path] = score > 0 and score >= min_score
    blocks = groupby(
        (node for node in nodes if is_content[node.path]), lambda node: node.block
    )
    return " ".join(
        " ".join("".join(node.text for node in block) for _, block in blocks).split()
    )


def _compute_path_stats(
    paths: list[TagPath], nodes: list[TextNode]
) -> dict[TagPath, _PathStats]:
    """Aggregate text statistics per path, attributing inline text to the path of its enclosing block."""
    path_stats = defaultdict(_PathStats)
    block_path = {}
    for path in paths:
        block_path[path] = block_path[path.parent] if is_inline(path.tag) else path
    for node in nodes:
        if length := len(node.text.strip()):
            stats = path_stats[block_path[node.path]]
            stats.blocks.add(node.block)
            if node.is_link:
                stats.link_characters += length
            else:
                stats.characters += length
                stats.punctuation += sum(map(node.text.count, _PUNCTUATION))
    for path in reversed(paths):
        stats = path_stats[path]
        parent_stats = path_stats[path.parent]
        stats.characters_below += stats.characters
        stats.has_landmark |= path.tag in _LANDMARK_TAGS
        parent_stats.characters_below += stats.characters_below
        parent_stats.has_landmark |= stats.has_landmark
    return path_stats


def _content_score(stats: _PathStats) -> float:
    n_blocks = max(len(stats.blocks), 1)
    text_ratio = stats.characters / n_blocks
    punctuation_ratio = stats.punctuation / n_blocks
    return stats.characters * math.sqrt(text_ratio * (1 + punctuation_ratio))


def _markup_weights(
    paths: list[TagPath], path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Return weight 0 for paths marked as boilerplate and their descendants, and 1 for all others.

    A form, or an element with a name such as "sidebar-left", is treated as a page wrapper if it contains a landmark
    and most of the text. An article nested in another article that has its own text is treated as a comment.
    """
    root = paths[0]
    weights = {root: 1.0}
    in_article = {root: False}
    nearest_article = {root: None}
    for path in paths[1:]:
        stats = path_stats[path]
        is_article = path.tag in ("article", "main") or not path.names.isdisjoint(
            _ARTICLE_NAMES
        )
        in_article[path] = in_article[path.parent] or is_article
        outer_article = nearest_article[path.parent]
        nearest_article[path] = path if path.tag == "article" else outer_article
        surrounding_chars = (
            path_stats[outer_article].characters_below - stats.characters_below
            if outer_article
            else 0
        )
        is_comment = (
            path.tag == "article"
            and not stats.has_landmark
            and surrounding_chars >= _TITLED_TEXT_CHARS
        )
        is_page_wrapper = (
            stats.has_landmark
            and 2 * stats.characters_below > path_stats[root].characters_below
        )
        is_header = (
            path.tag == "header" or ("header" in path.names and not is_page_wrapper)
        ) and not in_article[path]
        has_boilerplate_name = (
            path.tag not in HEADING_TAGS
            and not path.names.isdisjoint(_BOILERPLATE_NAMES)
        )
        is_boilerplate = (
            path.tag in _BOILERPLATE_TAGS
            or is_header
            or ((has_boilerplate_name or path.tag == "form") and not is_page_wrapper)
        )
        weights[path] = 0.0 if is_boilerplate or is_comment else weights[path.parent]
    return weights


def _propagation_weights(paths: list[TagPath]) -> dict[TagPath, tuple[float, float]]:
    """Return the ``(child-to-parent, parent-to-child)`` score multipliers for each non-root path."""
    root = paths[0]
    edge_weights, in_article = {}, {root: False}
    for path in paths[1:]:
        in_article[path] = in_article[path.parent] or path.tag == "article"
        if (
            path.tag not in _LAYOUT_TAGS
            or in_article[path.parent]
            or (path.parent is not root and _is_article_section(path))
        ):
            edge_weights[path] = 1, _TITLE_BOOST if path.tag == "h1" else 1
        elif path.tag == "td" or (
            path.elements and all(tag in _RICH_CONTENT_TAGS for tag, _ in path.elements)
        ):
            edge_weights[path] = _CROSS_REGION_WEIGHT, 1
        else:
            edge_weights[path] = _CROSS_REGION_WEIGHT, _CROSS_REGION_WEIGHT / (
                2 if path.parent is root else 1
            )
    return edge_weights


def _is_article_section(path: TagPath) -> bool:
    """Return whether a repeated layout element is named, a ``section``, paragraph-like, or a sibling of the title."""
    siblings = path.parent.elements
    if path.tag == "td" or siblings[path.tag, path.names] < 2:
        return False
    return (
        bool(path.names)
        or path.tag == "section"
        or all(is_inline(tag) for tag, _ in path.elements)
        or any(tag == "h1" for tag, _ in siblings)
    )


def _smooth_scores(
    scores: dict[TagPath, float], edge_weights: dict[TagPath, tuple[float, float]]
) -> dict[TagPath, float]:
    """Propagate weighted scores up and then down the tree, keeping the maximum for each path."""
    scores, max_score = dict(scores), max(scores.values())
    for path, (up_weight, _) in reversed(edge_weights.items()):
        scores[path.parent] = max(scores[path.parent], up_weight * scores[path])
    for path, (_, down_weight) in edge_weights.items():
        scores[path] = max(
            scores[path], min(down_weight * scores[path.parent], max_score)
        )
    return scores


def _link_density_weight(path: TagPath, stats: _PathStats) -> float:
    """Return a weight that falls quadratically with link density. Titles are exempt, as they are often links."""
    if path.tag == "h1" or not stats.link_characters:
        return 1.0
    return (stats.characters / (stats.characters + stats.link_characters)) ** 2
