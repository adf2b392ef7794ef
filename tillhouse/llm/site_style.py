"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, stored as a table with one row per *node* (DOM path). A node's
importance is based on the entropy across pages of its *presentation* (sequence of children) and its *content* (text
blocks). Templates repeat across pages while articles don't, so low-importance branches are pruned from each page.

Entropy can't detect boilerplate that changes on every page, such as reader comments and rotating ads, and gives no
signal for a host with a single page. Markup that identifies a branch as boilerplate is therefore used as a prior on
its importance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.dom import ADVERT_WORDS, Element, Page, parse_page, text_hash
from tillhouse.llm.tasks import unused_column_name, with_computed_columns
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized, scratch_steps

# Tags, and keywords in classes, ids and ARIA roles, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside header footer form dialog button label select".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo "
    "sidebar complementary widget related share social notice cookie cookies consent newsletter subscribe popup modal "
    "comment comments".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])

# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_MODIFIERS = ("has", "with", "without", "no")

# A node's descendants are weighted by this factor raised to its number of styles. The value comes from the paper.
_ATTENUATION = 0.9

_DIGITS = re.compile(r"[0-9]+")
_RESULT_SCHEMA = "text string, n_chars long"


@dataclass(frozen=True)
class PruningConfig:
    """Settings that control which DOM branches are pruned.

    A branch is pruned if its importance is below ``threshold`` times that of the page's main text. The importance of
    elements marked as boilerplate is multiplied by ``furniture_prior``; set it to 1 to use entropy alone. Inside
    ``<article>`` or ``<main>``, plain headings and paragraphs are always kept; a ``<div>`` or an element with a class
    is pruned only if it repeats across at least ``article_evidence`` distinct pages.
    """

    threshold: float = 0.5
    furniture_prior: float = 0.1
    article_evidence: int = 5


class _NodeScores(NamedTuple):
    pages: int
    styles: int
    presentation: float
    content: float


def extract_main_text(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    max_broadcast_nodes: int = 200_000,
) -> DataFrame:
    """Add each page's main ``text`` and ``n_chars``, replacing those columns if they exist. Requires ``url, html``.

    Retained blocks are joined in page order, separated by blank lines. Null, empty or all-boilerplate pages yield empty
    text. A page whose URL is null or has no host is treated as its own site. Pages of a site with identical structure
    and text, including duplicate rows, count once in its tree, but text is extracted for each.

    Trees are built with aggregations, so no task holds a whole site. If they total at most ``max_broadcast_nodes``
    nodes, they are broadcast to avoid shuffling the pages. Otherwise each page is joined to its own node scores.
    """
    html = F.col("html").cast("string")
    site = _site_key()
    page_key = F.xxhash64(site, html)
    with scratch_steps(pages.sparkSession) as store:
        schema = "outline long, nodes array<long>, features array<struct<node: long, is_style: boolean, feature: long>>"
        sources = pages.select(html, site.alias("site"), page_key.alias("page"))
        outlines = store(
            with_computed_columns(
                sources, ["html", "site"], _extract_page_outlines, schema
            ).drop("html", "site")
        )
        tree = store(_build_style_tree(outlines))
        if tree.count() <= max_broadcast_nodes:
            broadcast_tree = pages.sparkSession.sparkContext.broadcast(
                _index_scores_by_node(tree.toArrow().to_pylist())
            )
            return with_computed_columns(
                pages,
                [html, site],
                partial(_extract_with_broadcast_tree, pruning, broadcast_tree),
                _RESULT_SCHEMA,
            )
        page_nodes = (
            outlines.select("page", "nodes")
            .distinct()
            .select("page", F.explode("nodes").alias("node"))
        )
        page_scores = (
            join_lookup(page_nodes, tree, ["node"])
            .groupBy("page")
            .agg(F.collect_list(F.struct(tree.columns)))
        )
        scores = materialized(page_scores.toDF("page", "scores"), "style-scores")
    tmp_col = unused_column_name(pages)
    joined = pages.join(
        scores.select(F.struct("*").alias(tmp_col)),
        page_key == F.col(tmp_col)["page"],
        "left",
    )
    extract = partial(_extract_with_joined_scores, pruning)
    return with_computed_columns(
        joined, [html, site, F.col(tmp_col)["scores"]], extract, _RESULT_SCHEMA
    ).drop(tmp_col)


def _site_key() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), host_pattern, 1))
    return F.when(host != "", host).otherwise(F.xxhash64("html").cast("string"))


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``_NodeScores`` for each ``node``, with entropies normalized by the maximum for its page count."""
    counts = (
        outlines.select("outline", "features")
        .distinct()
        .select(F.inline("features"))
        .groupBy("node", "is_style", "feature")
        .count()
    )

    def sum_features(is_style: bool, value: Column) -> Column:
        return F.sum(F.when(F.col("is_style") == is_style, value))

    count = F.col("count")
    n_pages = sum_features(True, count)
    # Smooth with one unseen page so that a node with few observations isn't scored as pure template.
    max_entropy = F.log(n_pages + 1)
    style_repetition = sum_features(True, count * F.log(count)) / n_pages
    text_repetition = sum_features(False, count * F.log(count)) / sum_features(
        False, count
    )
    return counts.groupBy("node").agg(
        n_pages.alias("pages"),
        F.count_if("is_style").alias("styles"),
        F.round((F.log(n_pages) - style_repetition) / max_entropy, 6).alias(
            "presentation"
        ),
        F.round(1 - F.zeroifnull(text_repetition) / max_entropy, 6).alias("content"),
    )


def _extract_page_outlines(markup: pa.Array, sites: pa.Array) -> list:
    """Return each page's fingerprint, its nodes, and the style and text features it adds to the site's tree."""
    outlines, nodes, features = [], [], []
    for page in map(parse_page, markup.fill_null("").to_pylist(), sites.to_pylist()):
        children: dict[int, list[int]] = {}
        for element in page.elements:
            children.setdefault(element.node, []).extend(
                child.node for child in element.children
            )
        styles = [
            (node, True, text_hash(repr(layout))) for node, layout in children.items()
        ]
        # Mask numbers, since dates and counters vary within otherwise static text.
        texts = sorted(
            {
                (element.node, False, text_hash(_DIGITS.sub("0", text)))
                for element, text in page.blocks
            }
        )
        outlines.append(text_hash(repr(styles + texts)))
        nodes.append(list(children))
        features.append(styles + texts)
    return [outlines, nodes, features]


def _index_scores_by_node(rows: Iterable[dict]) -> dict[int, _NodeScores]:
    return {row.pop("node"): _NodeScores(**row) for row in rows}


def _extract_with_broadcast_tree(
    pruning: PruningConfig, tree: Broadcast, markup: pa.Array, sites: pa.Array
) -> list:
    return _extract_texts(pruning, markup, sites, repeat(tree.value))


def _extract_with_joined_scores(
    pruning: PruningConfig, markup: pa.Array, sites: pa.Array, scores: pa.Array
) -> list:
    return _extract_texts(
        pruning, markup, sites, map(_index_scores_by_node, scores.to_pylist())
    )


def _extract_texts(
    pruning: PruningConfig,
    markup: pa.Array,
    sites: pa.Array,
    trees: Iterable[Mapping[int, _NodeScores]],
) -> list:
    texts = []
    for page, tree in zip(
        map(parse_page, markup.fill_null("").to_pylist(), sites.to_pylist()), trees
    ):
        content_elements = _select_content_elements(page, tree, pruning)
        texts.append(
            "\n\n".join(
                text for element, text in page.blocks if element in content_elements
            )
        )
    return [texts, [len(text) for text in texts]]


def _select_content_elements(
    page: Page, tree: Mapping[int, _NodeScores], pruning: PruningConfig
) -> set[Element]:
    boilerplate, article = _classify_by_markup(page)
    priors = {
        element: pruning.furniture_prior if element in boilerplate else 1
        for element in page.elements
    }
    text_lengths = {element: sum(map(len, element.texts)) for element in page.elements}

    weighted_lengths: Counter[int] = Counter()
    for element in page.elements:
        if element.texts and priors[element] >= pruning.threshold:
            weighted_lengths[element.node] += (
                text_lengths[element] * tree[element.node].content ** 2
            )
    if not weighted_lengths:
        return set()
    main_node = max(weighted_lengths, key=weighted_lengths.get)
    cutoff = pruning.threshold * tree[main_node].content

    importance = _compute_branch_importance(page, tree, text_lengths, priors)
    main_path = set()
    for element in reversed(page.elements):
        if element.node == main_node or element in main_path:
            main_path.update((element, element.parent))

    unpruned, content_elements = {None}, set()
    for element in page.elements:
        scores = tree[element.node]
        # Cap boilerplate importance at the main text's score scaled by the element's prior.
        max_importance = priors[element] * tree[main_node].content
        is_protected = element in main_path or element in article
        if element.parent in unpruned and (
            is_protected or min(importance[element], max_importance) >= cutoff
        ):
            unpruned.add(element)
            is_prose = (
                element.tag in _ARTICLE_TAGS
                or element.tag != "div"
                and not element.names
            )
            if (
                scores.content >= cutoff
                or element in article
                and (is_prose or scores.pages < pruning.article_evidence)
            ):
                content_elements.add(element)
    return content_elements


def _compute_branch_importance(
    page: Page,
    tree: Mapping[int, _NodeScores],
    text_lengths: Mapping[Element, int],
    priors: Mapping[Element, float],
) -> dict[Element, float]:
    """Score each branch bottom-up as the weighted mean importance of its text, boosted by its presentation entropy."""
    importance, weights = {}, {}
    for element in reversed(page.elements):
        scores = tree[element.node]
        parts = [
            (importance[child], weights[child])
            for child in element.children
            if priors[child] == priors[element]
        ]
        parts.append((scores.content, math.sqrt(text_lengths[element])))
        weights[element] = sum(part_weight for _, part_weight in parts)
        content_score = sum(value * part_weight for value, part_weight in parts) / max(
            weights[element], 1
        )
        presentation_score = (1 - _ATTENUATION**scores.styles) * scores.presentation
        importance[element] = content_score + (1 - content_score) * presentation_score
    return importance


def _classify_by_markup(page: Page) -> tuple[set[Element], set[Element]]:
    """Return disjoint sets of boilerplate and article elements based on markup. Descendants inherit both labels."""
    boilerplate = set()
    article = set()
    in_plain_form = set()
    for element in page.elements:
        parent = element.parent
        markers = _find_boilerplate_markers(element.tag, element.names)
        if parent in article:
            markers = markers - {"header"}
        # Some sites wrap the whole page in one form.
        overrides_parent = (
            element.tag == "main"
            or element.tag == "article"
            and parent in in_plain_form
        )
        if markers or parent in boilerplate and not overrides_parent:
            boilerplate.add(element)
            if markers <= {"form"} and (
                parent in in_plain_form or parent not in boilerplate
            ):
                in_plain_form.add(element)
        elif element.tag in _ARTICLE_TAGS or parent in article:
            article.add(element)
    return boilerplate, article


@lru_cache(maxsize=4096)
def _find_boilerplate_markers(tag: str, names: tuple[str, ...]) -> frozenset[str]:
    split_names = [re.split("[-_]+", name) for name in names]
    words = {
        word
        for parts in split_names
        if not any(word in _MODIFIERS for word in parts)
        for word in parts
    }
    return _BOILERPLATE_WORDS & words | _BOILERPLATE_TAGS & {tag}
