"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The page trees of each host are merged by layout box path. Two entropies are computed per node: how
its child boxes vary across pages (presentation), and how many pages each of its text blocks appears
on (content). Subtrees with the same structure and text on many pages are treated as the site
template and removed from each page. Boxes that rotate through a few teasers or adverts are also
removed, even though no single item appears on many pages.

Repetition alone cannot detect reader comments, adverts that always differ, or the template of a
single-page site. Boxes therefore also get zero importance if the markup identifies them as
boilerplate or places them outside the article subtree.

Null and empty html produce an empty string. A page without a host is treated as its own site, and
duplicate pages are counted separately. A page keeps its most important box even if other pages
repeat it, unless all its boxes are marked as boilerplate. Null and duplicate ids pass through,
other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

import math
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from strongroom.llm.batches import apply_text_udf
from strongroom.llm.page_tree import ARTICLE, FURNITURE, MAIN, PART, PLAIN, parse_page
from strongroom.operators.joins import join_lookup
from strongroom.storage.scratch import as_table

# Weight of a node's descendants in its importance when the node has the same style on all pages.
_ATTENUATION = 0.9
# Text above this link density is treated as a link list and weighted by its non-link fraction.
_LINK_DENSITY_THRESHOLD = 0.6

_BOX_FIELDS = {
    "path": "int64",
    "parent": "int32",
    "style": "int64",
    "hint": "int32",
    "headline": "bool",
}
_BLOCK_FIELDS = {"box": "int32", "text": "string", "linked": "int32", "repeat": "bool"}
_TREE_SCHEMA = """
    boxes array<struct<path: bigint, parent: int, style: bigint, hint: int, headline: boolean>>,
    blocks array<struct<box: int, text: string, linked: int, repeat: boolean>>
"""


def extract_main_texts(
    pages: DataFrame, threshold: float = 0.7, markup_hints: bool = True
) -> DataFrame:
    """Return (page_id, url, text, n_chars) with the main text of each (page_id, url, html) row.

    A box's text is kept if its importance is at least `threshold` times that of the page's main
    box. Blocks are joined with a space in page order. If `markup_hints` is false, only site
    statistics are used.

    Each page is parsed once. Subtrees are classified once per layout (all pages of a site with the
    same boxes), so no task has to hold an entire site in memory.
    """
    trees = as_table(_parse_page_trees(pages))
    layout_masks = as_table(
        _classify_layouts(trees, _build_style_tree(trees), threshold, markup_hints)
    )
    content_blocks = F.filter("blocks", lambda block: col("keep")[block["box"]])
    texts = join_lookup(trees, layout_masks, ["layout"]).withColumn(
        "text", array_join(content_blocks["text"], " ")
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _parse_page_trees(pages: DataFrame) -> DataFrame:
    def parse_batch(html_batch: pa.Array) -> pa.Array:
        tree_type = pa.struct(
            {
                "boxes": pa.list_(pa.struct(_BOX_FIELDS)),
                "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
            }
        )
        return pa.array(
            [parse_page(html) for html in html_batch.to_pylist()], tree_type
        )

    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    site = when(host != "", xxhash64(host)).otherwise(xxhash64("page_id", "html"))
    tree = apply_text_udf(parse_batch, _TREE_SCHEMA, "html").alias("tree")
    trees = pages.select("page_id", "url", site.alias("site"), tree)
    layout = xxhash64(
        "site", "tree.boxes.path", "tree.boxes.hint", "tree.boxes.headline"
    )
    return trees.select("page_id", "url", "site", layout.alias("layout"), "tree.*")


def _node_key(path: Column | str) -> Column:
    return xxhash64("site", path).alias("node")


def _build_style_tree(trees: DataFrame) -> DataFrame:
    """Return one row per node of each site's merged tree, with its two entropies in nats.

    `own_share` is the mean of exp(-entropy) over the node's text, so a block on n pages scores 1/n.
    Unlike entropy normalized by site size, this signal does not weaken as the site grows.
    """
    page_count = col("count")
    presentation_stats = (
        trees.select("site", inline("boxes"))
        .groupBy(_node_key("path"), "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum(page_count).alias("pages"),
            count("*").alias("styles"),
            (
                ln(F.sum(page_count))
                - F.sum(page_count * ln(page_count)) / F.sum(page_count)
            ).alias("style_entropy"),
        )
    )

    def summarize_block(block: Column) -> Column:
        return struct(
            _node_key(col("boxes")[block["box"]]["path"]),
            xxhash64(block["text"]).alias("block"),
            F.length(block["text"]).alias("length"),
            block["linked"].alias("linked"),
        )

    # A block that occurs once on each of n pages has entropy ln(n).
    char_count = page_count * col("length")
    distinct_blocks = F.filter("blocks", lambda block: ~block["repeat"])
    content_stats = (
        trees.select(inline(transform(distinct_blocks, summarize_block)))
        .groupBy("node", "block", "length", "linked")
        .count()
        .groupBy("node")
        .agg(
            F.sum(char_count).alias("characters"),
            (F.sum(char_count * ln(page_count)) / F.sum(char_count)).alias(
                "block_entropy"
            ),
            (F.sum("length") / F.sum(char_count)).alias("own_share"),
            (F.sum(page_count * col("linked")) / F.sum(char_count)).alias("link_share"),
        )
    )
    return presentation_stats.join(content_stats, "node", "left").fillna(0)


def _classify_layouts(
    trees: DataFrame, style_tree: DataFrame, threshold: float, markup_hints: bool
) -> DataFrame:
    """Return one row per layout, with a boolean array `keep` that flags its content boxes."""

    def classify_batch(layouts: pa.Array) -> pa.Array:
        masks = [_flag_content_boxes(boxes, threshold) for boxes in layouts.to_pylist()]
        return pa.array(masks, pa.list_(pa.bool_()))

    boxes = trees.select("layout", "site", posexplode("boxes").alias("place", "box"))
    hint = (col("box.hint") if markup_hints else lit(PLAIN)).alias("hint")
    headline = (col("box.headline") & lit(markup_hints)).alias("headline")
    boxes = boxes.select(
        "layout", _node_key("box.path"), "place", "box.parent", headline, hint
    )
    box_stats = join_lookup(boxes.distinct(), style_tree, ["node"])
    box = struct(
        *(name for name in box_stats.columns if name not in ("layout", "node"))
    )
    layouts = box_stats.groupBy("layout").agg(
        sort_array(collect_list(box)).alias("boxes")
    )
    return layouts.select(
        "layout", arrow_udf(classify_batch, "array<boolean>")("boxes").alias("keep")
    )


def _flag_content_boxes(boxes: list[dict], threshold: float) -> list[bool]:
    """Flag a layout's content boxes. Assumes parents come first and the root is on every page.

    A subtree is pruned if its importance is below half the cutoff for a single box, which also
    removes dates or counters that vary inside a template. If no article root is found, a box's text
    must also be about as page-specific (`own_share`) as that of the main box.
    """
    is_boilerplate = _subtree_mask(
        boxes, {i for i, box in enumerate(boxes) if box["hint"] == FURNITURE}
    )
    content_scores = [
        0.0 if excluded else _content_importance(box, boxes[0]["pages"])
        for box, excluded in zip(boxes, is_boilerplate)
    ]
    text_lengths = [
        0.0 if excluded else box["characters"] / box["pages"]
        for box, excluded in zip(boxes, is_boilerplate)
    ]
    main_index = max(
        range(len(boxes)), key=lambda i: content_scores[i] * text_lengths[i]
    )
    min_score = threshold * content_scores[main_index]

    composite_scores = _composite_importance(boxes, content_scores, text_lengths)
    low_score_indices = {
        i for i, score in enumerate(composite_scores) if score < min_score / 2
    }
    is_pruned = _subtree_mask(
        boxes, low_score_indices - set(_path_to_root(boxes, main_index))
    )
    candidates = {
        i
        for i, score in enumerate(content_scores)
        if score >= min_score and score and not is_pruned[i]
    }
    headlines = {i for i in candidates if boxes[i]["headline"]}
    if article_root := _find_article_root(boxes, main_index, headlines, text_lengths):
        in_article = _subtree_mask(boxes, {article_root})
    else:
        in_article = [
            box["own_share"] >= threshold * boxes[main_index]["own_share"]
            for box in boxes
        ]
    return [
        i in candidates and (in_article[i] or i in headlines) for i in range(len(boxes))
    ]


def _subtree_mask(boxes: list[dict], roots: set[int]) -> list[bool]:
    """Return whether each box is in a subtree rooted at one of `roots`."""
    mask = [0 in roots]
    for i, box in enumerate(boxes[1:], 1):
        mask.append(i in roots or mask[box["parent"]])
    return mask


def _path_to_root(boxes: list[dict], start: int) -> list[int]:
    path = [start]
    while path[-1]:
        path.append(boxes[path[-1]]["parent"])
    return path


def _find_article_root(
    boxes: list[dict], main_index: int, headlines: set[int], text_lengths: list[float]
) -> int:
    """Return the root index of the article containing the main box, or 0 if none is found.

    Prefer the outermost article element. Otherwise use the lowest non-`PART` common ancestor of the
    main box and the headline if it holds at least a third of the text, and then the main element.
    """
    ancestors = _path_to_root(boxes, main_index)
    if articles := [i for i in ancestors if boxes[i]["hint"] == ARTICLE]:
        return articles[-1]
    headline_ancestors = set(_path_to_root(boxes, min(headlines, default=0)))
    common_ancestor = next(
        i for i in ancestors if i in headline_ancestors and boxes[i]["hint"] != PART
    )
    if common_ancestor and 3 * sum(
        compress(text_lengths, _subtree_mask(boxes, {common_ancestor}))
    ) >= sum(text_lengths):
        return common_ancestor
    return next((i for i in ancestors if boxes[i]["hint"] == MAIN), 0)


def _content_importance(box: dict, num_site_pages: int) -> float:
    """Score a node from 1 (all blocks unique) to near 0 (all on every page), penalizing link lists."""
    novelty = 1 - box["block_entropy"] / math.log(num_site_pages + 1)
    return novelty * (
        1 - box["link_share"] if box["link_share"] > _LINK_DENSITY_THRESHOLD else 1
    )


def _composite_importance(
    boxes: list[dict], content_scores: list[float], text_lengths: list[float]
) -> list[float]:
    """Combine each node's style diversity with the length-weighted importance of its subtree."""
    composite_scores, text_lengths = list(content_scores), list(text_lengths)
    weighted_sums = [
        score * length for score, length in zip(content_scores, text_lengths)
    ]
    internal_nodes = {box["parent"] for box in boxes}
    for i in range(len(boxes) - 1, 0, -1):
        box = boxes[i]
        if i in internal_nodes and text_lengths[i]:
            style_diversity = (
                box["style_entropy"] / math.log(box["pages"])
                if box["pages"] > 1
                else 1.0
            )
            subtree_weight = _ATTENUATION ** box["styles"]
            subtree_score = weighted_sums[i] / text_lengths[i]
            composite_scores[i] = (
                1 - subtree_weight
            ) * style_diversity + subtree_weight * subtree_score
        text_lengths[box["parent"]] += text_lengths[i]
        weighted_sums[box["parent"]] += composite_scores[i] * text_lengths[i]
    return composite_scores
