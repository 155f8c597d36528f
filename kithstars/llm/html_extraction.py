"""Main-text extraction from web pages using per-host wrapper induction.

The element trees of a host's pages are merged into a template by simple tree matching. Each page
is aligned to the template, and the texts in each slot are counted across pages. Constant text is
treated as boilerplate. Slots with varying text hold the content, and host-level totals determine
which of them form the article. A page's text is extracted from the nodes aligned to those slots.
Induction shuffles only trees and hashes, and no single task processes all pages of a host.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from kithstars.functions.numbers import hash_bucket
from kithstars.llm.arrays import to_python_values
from kithstars.llm.batches import Columns, split_batches, map_batches
from kithstars.llm.documents import to_valid_utf8
from kithstars.llm.page_regions import (
    ARTICLE_SHARE,
    classify_content_nodes,
    furniture_of,
)
from kithstars.llm.page_trees import Block, Node, Page
from kithstars.llm.tables import CompressedScratchTable
from kithstars.llm.tree_matching import Template
from kithstars.operators.joins import lookup
from kithstars.sources.scratch import tidy

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
BLOCK_SEPARATOR = "\n\n"

# A block's text hash, character count and link character count.
BLOCK_METRICS_SCHEMA = "text BIGINT, chars BIGINT, links BIGINT"

# Approximate number of trees per merge. Hosts with more trees need additional passes.
TREES_PER_MERGE = 32

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Wrapper(NamedTuple):
    """A host's template, per-slot content flags, and the ``(slot, hash)`` of each constant text.

    ``shares`` is each slot's mean text length on the pages that fill it, as a fraction of the
    average article length.
    """

    template: str
    content: list[bool]
    constants: Collection[tuple[int, int]]
    shares: list[float]


@tidy
def induce_wrappers(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.8
) -> DataFrame:
    """Return ``(host, wrapper)`` for each host with at least two distinct pages.

    Wrappers are serialised as JSON. Pages are deduplicated by content, so copies of an article
    never cause it to be treated as constant text.

    Args:
        pages: DataFrame with ``url`` and ``html`` columns.
        min_pages: Minimum number of distinct pages on which a text must appear in the same slot
            to count as constant.
        min_share: Minimum fraction of the host's distinct pages on which it must also appear there.
    """
    host_pages = pages.select(
        _extract_host(), to_valid_utf8("html").alias("html")
    ).filter("host != ''")
    schema = f"host STRING, tree STRING, blocks ARRAY<STRUCT<node INT, {BLOCK_METRICS_SCHEMA}>>"
    outlines = CompressedScratchTable(
        map_batches(host_pages, _extract_outlines, schema).distinct()
    ).rows

    templates = _build_host_templates(outlines)

    schema = f"host STRING, n_pages BIGINT, slot INT, {BLOCK_METRICS_SCHEMA}, opens_slot BOOLEAN"
    slot_texts = map_batches(lookup(outlines, templates, "host"), _fill_slots, schema)
    is_constant = count("*") >= greatest(lit(min_pages), F.max("n_pages") * min_share)
    text_stats = slot_texts.groupBy("host", "slot", "text").agg(
        is_constant.alias("constant"),
        *[F.sum(metric).alias(metric) for metric in ("chars", "links")],
        count_if("opens_slot").alias("pages"),
    )
    slot_stats = text_stats.groupBy("host", "slot").agg(
        *[
            expr(f"sum(IF(constant, 0, {metric})) AS {metric}")
            for metric in ("chars", "links")
        ],
        expr("collect_list(IF(constant, text, NULL)) AS constants"),
        F.sum("pages").alias("pages"),
    )
    slot_list = expr(
        "collect_list(struct(slot, chars, links, constants, pages)) AS slots"
    )
    host_stats = slot_stats.groupBy("host").agg(slot_list).join(templates, "host")
    return CompressedScratchTable(
        map_batches(host_stats, _decide, "host STRING, wrapper STRING")
    ).rows


@tidy
def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main text from each row's full ``html`` and return ``(page_id, url, text)``.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by a blank line. A null or empty page gives ''. Extraction falls
    back to page-level classification if a page has no host or wrapper, or if its article lies
    outside the content slots. Elements with no matching slot are also classified at page level.
    Duplicate rows get the same text, empty input gives an empty result, and extra columns are
    ignored.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        wrappers: Output of ``induce_wrappers``. Defaults to wrappers induced from ``pages``.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.select(
        "page_id", "url", _extract_host(), to_valid_utf8("html").alias("html")
    )
    with_wrappers = lookup(host_pages, wrappers, "host", "left")
    return map_batches(
        with_wrappers, _extract_text_batches, "page_id BIGINT, url STRING, text STRING"
    )


def _build_host_templates(outlines: DataFrame) -> DataFrame:
    """Merge the distinct trees of each multi-page host and return ``(host, n_pages, template)``.

    Trees are hashed into small buckets. Each bucket is merged into one tree, most frequent first,
    and the process repeats on the results until one tree per host remains.
    """
    layouts = CompressedScratchTable(
        outlines.groupBy("host", "tree").agg(count("*").alias("n_pages"))
    ).rows
    totals = layouts.groupBy("host").agg(
        count("*").alias("n_parts"), F.sum("n_pages").alias("n")
    )
    tree_counts = CompressedScratchTable(
        totals.filter("n > 1").drop("n"), most=F.max("n_parts")
    )
    trees = lookup(layouts, tree_counts.rows, "host").withColumn(
        "part", xxhash64("tree")
    )
    merged = CompressedScratchTable(_merge_parts(trees))
    total_fan_in = TREES_PER_MERGE
    while total_fan_in < (tree_counts.metrics["most"] or 0):
        merged = merged.replace(_merge_parts(merged.rows))
        total_fan_in = total_fan_in * TREES_PER_MERGE
    return merged.rows.select("host", "n_pages", col("tree").alias("template"))


def _merge_parts(trees: DataFrame) -> DataFrame:
    n_parts = ceil(col("n_parts") / TREES_PER_MERGE)
    bucketed = trees.withColumns(
        {"n_parts": n_parts, "part": hash_bucket(n_parts, "part")}
    )
    sorted_trees = sort_array(collect_list(struct(-col("n_pages"), "tree")))["tree"]
    parts = bucketed.groupBy("host", "n_parts", "part").agg(
        F.sum("n_pages").alias("n_pages"), sorted_trees.alias("trees")
    )
    schema = "host STRING, n_parts BIGINT, part BIGINT, n_pages BIGINT, tree STRING"
    return map_batches(parts, _merge_trees, schema)


def _extract_host() -> Column:
    return lower(regexp_extract(to_valid_utf8("url"), HOST_PATTERN, 1)).alias("host")


def _parse_html(html: str) -> tuple[tuple[Node, ...], list[Block]]:
    """Parse a page into its tree and text blocks, dropping elements marked up as boilerplate."""
    page = Page(html)
    is_boilerplate, _ = furniture_of(tuple(page.nodes))
    tree, index_map = [], {}
    for index, (parent, tag, hints) in enumerate(page.nodes):
        if not is_boilerplate[index]:
            index_map[index] = len(tree)
            tree.append(Node(index_map.get(parent, -1), tag, hints))
    blocks = [
        Block(index_map[node], text, links)
        for node, text, links in page.blocks
        if node in index_map
    ]
    return tuple(tree), blocks


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _parse_tree(stored: str) -> tuple[Node, ...]:
    return tuple(Node(*node) for node in json.loads(stored))


@lru_cache(maxsize=256)
def _align_to_template(template: str, tree: str) -> dict[int, int]:
    return Template([_parse_tree(template)]).align(_parse_tree(tree))


@lru_cache(maxsize=256)
def _parse_wrapper(stored: str) -> Wrapper:
    template, content, constants, shares = json.loads(stored)
    return Wrapper(template, content, set(map(tuple, constants)), shares)


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "html"):
        trees, block_metrics = [], []
        for tree, blocks in map(_parse_html, to_python_values(batch["html"])):
            trees.append(json.dumps(tree))
            block_metrics.append(
                [
                    (node, _hash_text(text), len(text), links)
                    for node, text, links in blocks
                ]
            )
        yield batch["host"], trees, block_metrics


def _merge_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        templates = (
            Template([*map(_parse_tree, trees.as_py())]) for trees in batch["trees"]
        )
        serialised = [json.dumps(template.as_tree()) for template in templates]
        yield batch["host"], batch["n_parts"], batch["part"], batch[
            "n_pages"
        ], serialised


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "tree"):
        rows = []
        for page in batch.to_pylist():
            node_to_slot = _align_to_template(page["template"], page["tree"])
            blocks = (
                block.values()
                for block in page["blocks"]
                if block["node"] in node_to_slot
            )
            slot_texts = {
                (node_to_slot[node], text_hash): metrics
                for node, text_hash, *metrics in blocks
            }
            seen = set()
            for (slot, text_hash), metrics in slot_texts.items():
                rows.append(
                    (
                        page["host"],
                        page["n_pages"],
                        slot,
                        text_hash,
                        *metrics,
                        slot not in seen,
                    )
                )
                seen.add(slot)
        if rows:
            yield list(zip(*rows))


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "template"):
        wrappers = []
        for host in batch.to_pylist():
            template, slots = host["template"], host["slots"]
            metrics = [(slot["slot"], slot["chars"], slot["links"]) for slot in slots]
            constants = sorted(
                (slot["slot"], text_hash)
                for slot in slots
                for text_hash in slot["constants"]
            )
            is_content = classify_content_nodes(_parse_tree(template), metrics)
            shares = _compute_article_shares(slots, is_content, host["n_pages"])
            wrappers.append(Wrapper(template, is_content, constants, shares))
        yield batch["host"], list(map(json.dumps, wrappers))


def _compute_article_shares(
    slots: list[dict], is_content: list[bool], n_pages: int
) -> list[float]:
    content_slots = [
        slot
        for slot in slots
        if is_content[slot["slot"]] and slot["chars"] > slot["links"]
    ]
    avg_article_chars = (
        sum(slot["chars"] - slot["links"] for slot in content_slots) / n_pages
    )
    shares = [0.0] * len(is_content)
    for slot in content_slots:
        shares[slot["slot"]] = (
            (slot["chars"] - slot["links"]) / slot["pages"] / avg_article_chars
        )
    return shares


def _extract_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "html"):
        texts = map(
            _extract_main_text,
            to_python_values(batch["html"]),
            to_python_values(batch["wrapper"]),
        )
        yield batch["page_id"], batch["url"], list(texts)


def _extract_main_text(html: str, stored_wrapper: str | None) -> str:
    tree, blocks = _parse_html(html)
    if stored_wrapper:
        wrapper = _parse_wrapper(stored_wrapper)
        node_to_slot = _align_to_template(wrapper.template, json.dumps(tree))
        constants = wrapper.constants
        blocks = [
            b
            for b in blocks
            if (node_to_slot.get(b.node), _hash_text(b.text)) not in constants
        ]
        is_content = _classify_nodes_with_wrapper(tree, blocks, wrapper, node_to_slot)
    else:
        is_content = _classify_page_nodes(tree, blocks)
    return BLOCK_SEPARATOR.join(
        block.text for block in blocks if is_content[block.node]
    )


def _classify_page_nodes(tree: tuple[Node, ...], blocks: list[Block]) -> list[bool]:
    return classify_content_nodes(
        tree, [(node, len(text), links) for node, text, links in blocks]
    )


def _classify_nodes_with_wrapper(
    tree: tuple[Node, ...],
    blocks: list[Block],
    wrapper: Wrapper,
    node_to_slot: dict[int, int],
) -> list[bool]:
    """Flag content nodes using the wrapper, adding page-level results if it misses the article.

    The fallback applies when much of the non-link text has no slot, or when the page fills only
    minor content slots such as a headline or dateline. A short article in the main content slot
    does not trigger it.
    """
    is_page_content = _classify_page_nodes(tree, blocks)
    is_content = []
    for index, node in enumerate(tree):
        if index in node_to_slot:
            is_content.append(wrapper.content[node_to_slot[index]])
        else:
            is_content.append(is_content[node.parent] or is_page_content[index])

    char_threshold = (1 - ARTICLE_SHARE) * _prose(blocks)
    content_blocks = [block for block in blocks if is_content[block.node]]
    filled_slots = {
        node_to_slot[block.node]
        for block in content_blocks
        if block.node in node_to_slot
    }
    is_marginal = sum(wrapper.shares[slot] for slot in filled_slots) < 1 - ARTICLE_SHARE
    if (
        all(tree[block.node].tag in HEADING_TAGS for block in content_blocks)
        or (is_marginal and _prose(content_blocks) < char_threshold)
        or _prose(block for block in blocks if block.node not in node_to_slot)
        > char_threshold
    ):
        return [
            by_host or by_page for by_host, by_page in zip(is_content, is_page_content)
        ]
    return is_content


def _prose(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)
