"""Main text extraction with site style trees (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages", 2003).

The pages of a host are merged into one tree. Nodes with the same presentation and content on every page are
boilerplate, while nodes that vary hold the main content; entropy measures both kinds of variation. A node's id is the
hash of its path from the host, so merging is a plain aggregation that never collects a host's pages in one task.

Pages with the same nodes share a *layout*. Each layout is pruned once, and the result is joined back to its pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import bytes_of, with_arrow_columns
from redeemark.llm.html_pages import Page, parse_page
from redeemark.llm.pruning import Node, prune
from redeemark.llm.tables import carried, first_per_key, materialize_stage
from redeemark.llm.urls import url_host
from redeemark.operators.joins import lookup

_PARSED_SCHEMA = """
    layout long,
    outline array<struct<
        node: long, parent: int, label: long, kind: string, suspect: boolean, titled: boolean, has_text: boolean
    >>,
    styles array<struct<node: long, style: long, link_chars: long>>,
    features array<struct<node: long, feature: long, chars: long>>,
    blocks array<struct<branch: int, feature: long, text: string>>
"""


def extract_main_text(pages: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``: the retained blocks in page order, one per line.

    Branches scoring below ``min_importance`` times the importance of the main content branch are removed, as are
    low-scoring blocks that appear on most pages. Null or empty HTML and boilerplate-only pages produce empty text.
    Pages whose ``url`` has no host are treated as one site. For a host with only one distinct page, only markup and
    text length are used, and ties for the main branch go to the earlier one. Even a very long page is parsed in one
    task. Duplicate rows are preserved, empty input returns no rows, and an existing ``text`` column is replaced.
    """
    parsed = materialize_stage(
        parse_pages(pages.select("url", "html", carried(pages, "html", "text"))).drop(
            "url", "html"
        )
    )
    outlines = first_per_key(parsed.select("layout", "outline"), ["layout"])
    nodes = outlines.select("layout", F.posexplode("outline")).select(
        "layout", "pos", "col.*"
    )
    scored = lookup(nodes, node_importance(parsed), ["node"])
    layouts = scored.groupBy("layout").agg(
        F.sort_array(F.collect_list(F.struct("pos", *Node._fields))).alias("nodes")
    )

    def prune_layouts(trees: pa.Array) -> Iterator[tuple]:
        for tree in trees:
            fields = (tree.values.field(name).to_pylist() for name in Node._fields)
            yield prune(list(map(Node, *fields)), min_importance)

    pruned_schema = "kept array<boolean>, noise array<long>"
    pruned = materialize_stage(
        with_arrow_columns(layouts, pruned_schema, prune_layouts, F.col("nodes")).drop(
            "nodes"
        )
    )
    main_blocks = F.filter(
        "blocks",
        lambda block: F.get("kept", block.branch)
        & ~F.array_contains("noise", block.feature),
    )
    joined = lookup(parsed.select("carried", "layout", "blocks"), pruned, ["layout"])
    return joined.withColumn("text", F.array_join(main_blocks["text"], "\n")).select(
        "carried.*", "text"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``layout`` and ``outline``, the ``styles`` and ``features`` of its nodes, and its ``blocks``."""

    def parse_batch(host_hashes: pa.Array, html_docs: pa.Array) -> Iterator[tuple]:
        for host_hash, html in zip(host_hashes.to_pylist(), html_docs):
            yield _to_parsed_row(
                host_hash,
                parse_page(html.as_py().decode("utf-8-sig", errors="replace")),
            )

    return with_arrow_columns(
        pages,
        _PARSED_SCHEMA,
        parse_batch,
        F.xxhash64(url_host("url")),
        bytes_of("html"),
    )


def node_importance(parsed: DataFrame) -> DataFrame:
    """Compute importance scores for the style trees of all hosts, one row per ``node``.

    ``presentation`` is the entropy of the node's styles across its pages. ``content`` is one minus the mean entropy of
    its features across those pages, scaled by its fraction of non-link text. A feature is a text block with its digits
    removed. Entropies use the page count plus one as the log base, which discounts small samples.
    ``recurring`` lists features found on over half of the pages; its size is at most twice the mean blocks per page.
    """
    pages = F.col("pages")
    by_style = parsed.select(F.inline("styles")).groupBy("node", "style")
    by_style = by_style.agg(
        F.count("*").alias("pages"), F.sum("link_chars").alias("link_chars")
    )
    style_stats = by_style.groupBy("node").agg(
        F.sum(pages).alias("pages"),
        F.count("*").alias("styles"),
        F.sum("link_chars").alias("link_chars"),
        (F.log(F.sum(pages)) - F.sum(pages * F.log(pages)) / F.sum(pages)).alias(
            "style_entropy"
        ),
    )
    by_feature = parsed.select(F.inline("features")).groupBy("node", "feature")
    by_feature = by_feature.agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars")
    )
    # Pre-aggregate single-page features so that fewer rows are joined to their node's page count.
    by_feature = by_feature.groupBy(
        "node", "pages", F.when(pages > 1, F.col("feature")).alias("feature")
    )
    by_feature = by_feature.agg(F.sum("chars").alias("chars"))
    feature_score = F.struct(
        "feature", (1 - F.log(pages) / F.log1p("of_node")).alias("importance")
    )
    text_stats = (
        lookup(by_feature, style_stats.select("node", pages.alias("of_node")), ["node"])
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            (F.sum(F.col("chars") * F.log(pages)) / F.sum("chars")).alias(
                "text_entropy"
            ),
            F.collect_list(
                F.when((pages > 1) & (2 * pages > F.col("of_node")), feature_score)
            ).alias("recurring"),
        )
    )
    non_link_ratio = F.greatest(1 - F.col("link_chars") / F.col("chars"), F.lit(0.0))
    return lookup(style_stats, text_stats, ["node"]).select(
        "node",
        "pages",
        "styles",
        (F.col("style_entropy") / F.log1p(pages)).alias("presentation"),
        F.coalesce(
            (1 - F.col("text_entropy") / F.log1p(pages)) * non_link_ratio, F.lit(0.0)
        ).alias("content"),
        F.coalesce(F.col("chars") / pages, F.lit(0.0)).alias("chars"),
        F.coalesce("recurring", F.array()).alias("recurring"),
    )


def _to_parsed_row(host_hash: int, page: Page) -> tuple:
    """Convert a page to a ``_PARSED_SCHEMA`` row. Siblings sharing a label are distinguished by position and count."""
    sibling_counts = Counter((branch.parent, branch.label) for branch in page.branches)
    seen = Counter()
    node_ids = []
    for branch in page.branches:
        seen[key := (branch.parent, branch.label)] += 1
        parent_id = node_ids[branch.parent] if node_ids else host_hash
        node_ids.append(
            _hash(
                f"{parent_id}/{branch.label}/{seen[key]}/{sibling_counts[key]}".encode()
            )
        )

    feature_ids = [
        _hash_block(text.encode()) ^ node_ids[node_idx]
        for node_idx, text in page.blocks
    ]
    feature_chars = {
        (node_idx, feature_id): len(text)
        for (node_idx, text), feature_id in zip(page.blocks, feature_ids)
    }
    text_nodes = {node_idx for node_idx, _ in feature_chars}
    outline, styles = [], []
    for node_idx, (node_id, branch) in enumerate(zip(node_ids, page.branches)):
        attributes = branch.kind, branch.suspect, branch.titled, node_idx in text_nodes
        # Unnamed elements share a signature only if their first style entry also matches.
        signature = (
            branch.label
            if "." in branch.label
            else " ".join([branch.label, *branch.style[:1]])
        )
        outline.append((node_id, branch.parent, _hash(signature.encode()), *attributes))
        styles.append(
            (node_id, _hash(" ".join(branch.style).encode()), branch.link_chars)
        )
    features = [
        (node_ids[node_idx], feature_id, chars)
        for (node_idx, feature_id), chars in feature_chars.items()
    ]
    # Zero the feature id of headings, which may recur on every page and still be main content.
    blocks = [
        (node_idx, feature_ids[i] * (i not in page.captions), text)
        for i, (node_idx, text) in enumerate(page.blocks)
    ]
    return _hash(repr(outline).encode()), outline, styles, features, blocks


def _hash_block(block: bytes) -> int:
    """Hash a block, ignoring digits (dates and counters in boilerplate) unless they make up at least half of it."""
    without_digits = block.translate(None, b"0123456789")
    return _hash(without_digits if 2 * len(without_digits) > len(block) else block)


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) >> 1
