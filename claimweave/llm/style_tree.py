"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged so that elements with the same path become one node. The tree is a table
keyed by the hash of host and path, so merging is an aggregation and a host is never collected into a single
task. Each node gets two scores over the ``m`` pages that contain it, using entropy in base ``m + 1``:

* *presentation importance* is the entropy of its children's layouts;
* *content importance* is 1 minus the mean entropy of its text's distribution over those pages. It is computed per
  word, which detects menus whose items vary, and per block, which avoids penalising articles with a small
  vocabulary. The final score is the geometric mean of the two.

Templates have the same layout and text on every page, so they score low on both. :mod:`claimweave.llm.pruning` uses
the scores to find each page's article without relying on tag or class names. Explicit boilerplate markup is still
trusted, since entropy cannot distinguish an inline ad from a paragraph and gives no signal for a single-page host.

Pages are parsed twice, once for scoring and once for rendering, to avoid storing intermediate text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, char_length, expr
from xxhash import xxh3_64_intdigest

from claimweave.functions.sql import aliased_columns
from claimweave.llm.arrays import (
    lengths_to_bounds,
    factorize,
    list_column,
    mix64,
    struct_column,
)
from claimweave.llm.batches import chunk_slices, rechunk_batches, unused_column_name
from claimweave.llm.dom import Page
from claimweave.llm.pruning import ScoredNode, compute_keep_mask
from claimweave.llm.shards import (
    bucket_of,
    apply_per_bucket,
    pack_messages,
    message_schema,
    unpack_messages,
)
from claimweave.llm.words import Words, deduplicate_segments
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import Stage, stage, stage_table
from claimweave.session import core_count, eager_shuffle_cleanup

# A branch with k layouts takes ATTENUATION ** k of its importance from its descendants' text.
ATTENUATION = 0.9

# Bytes of HTML per shard, whose word counts are pre-aggregated before the shuffle, and per shuffle bucket.
SHARD_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20

_HOST = r"lower(regexp_extract(url, r'^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)'))"
_PAGE_FIELDS = ScoredNode._fields[: ScoredNode._fields.index("content")]
_NODE_FIELDS_DDL = f"node: BIGINT, layout: BIGINT, {', '.join(f'{name}: INT' for name in _PAGE_FIELDS)}"
_OUTLINE_SCHEMA = f"page BINARY, site STRING, nodes ARRAY<STRUCT<{_NODE_FIELDS_DDL}, blocks: ARRAY<STRUCT<value: BIGINT, length: INT>>>>"
_BLOCKS_TYPE = pa.list_(pa.struct([("value", pa.int64()), ("length", pa.int32())]))
_WORD_FIELDS = ("owner", "word", "spread")


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, trees: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` and its length in code points, ``n_chars``, to (``url``, ``html``) rows.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines. A branch is pruned if its importance is below ``threshold`` times that of the main text. Style
    trees are built from ``pages`` unless ``trees`` supplies them from an earlier crawl; nodes missing from those
    trees are treated as new and important.

    Null, empty and boilerplate-only pages produce empty text. A page whose URL has no host is scored on its
    own. Duplicate pages within a host are counted once and get the same text. If two nodes tie as the main
    text, the first is chosen. Pages and blocks are never truncated, whatever their length or depth. Existing
    ``text`` and ``n_chars`` columns are overwritten, others are preserved, and empty input gives empty output.
    """
    defaults = {"content": 1, "presentation": 0, "damping": 1, "usual_chars": "chars"}
    scores_sql = ", ".join(
        f"coalesce({name}, {default}) AS {name}" for name, default in defaults.items()
    )
    sorted_nodes = expr(
        f"sort_array(collect_list(struct(place, {', '.join(_PAGE_FIELDS)}, {scores_sql})))"
    )
    keep_mask_udf = arrow_udf(
        lambda scored_pages: _compute_keep_masks(scored_pages, threshold), "BINARY"
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        parsed = _Outlines(pages)
        scores = stage(
            (parsed.trees() if trees is None else trees).select("node", *defaults)
        )
        by_page = (
            lookup_join(parsed.nodes, scores, "node", "left")
            .groupBy("page")
            .agg(sorted_nodes.alias("nodes"))
        )
        keep_masks = stage(by_page.select("page", keep_mask_udf("nodes").alias("kept")))
        parsed.stored.release()
    key_col = unused_column_name(pages)
    keyed = pages.withColumn(key_col, _page_key())
    with_masks = lookup_join(
        keyed,
        keep_masks.select(f"page AS {key_col}", f"kept AS {key_col}_kept"),
        key_col,
        "left",
    )
    rendered = with_masks.withColumn(
        "text",
        arrow_udf(_render, "STRING").asNondeterministic()("html", f"{key_col}_kept"),
    )
    return rendered.drop(key_col, f"{key_col}_kept").withColumn(
        "n_chars", char_length("text").cast("bigint")
    )


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Build the style trees, with one row per ``site`` and ``node``.

    Each row has the node's page count (``pages``), its ``presentation`` and ``content`` importance, its
    ``damping``, and ``usual_chars``: the mean length of its direct text on those pages.
    """
    return _Outlines(pages).trees()


class _Outlines:
    """Parsed, deduplicated pages: their ``nodes`` without text, plus packed word counts for each node."""

    def __init__(self, pages: DataFrame):
        keyed = pages.select(
            _page_key().alias("page"), *aliased_columns(host=_HOST), "html"
        )
        total_bytes = pages.selectExpr("coalesce(sum(octet_length(html)), 0)").first()[
            0
        ]
        self._buckets = max(
            core_count(pages.sparkSession), -(-total_bytes // BUCKET_BYTES)
        )
        duplicate_keys = stage(
            keyed.groupBy("page").count().where("count > 1").select("page")
        )
        deduplicated = lookup_join(
            keyed, duplicate_keys, "page", "left_semi"
        ).dropDuplicates(["page"])
        distinct_pages = (
            lookup_join(keyed, duplicate_keys, "page", "left_anti").union(deduplicated)
            if duplicate_keys.rows
            else keyed
        )
        with_site = distinct_pages.selectExpr(
            "page", "coalesce(nullif(host, ''), hex(page)) AS site", "html AS text"
        )
        schema = f"{_OUTLINE_SCHEMA}, {message_schema(*_WORD_FIELDS)}"
        self.stored: Stage = stage_table(
            with_site.mapInArrow(partial(_parse, buckets=self._buckets), schema)
        )
        outlines = self.stored.frame.selectExpr(
            "page", "site", "posexplode(nodes) AS (place, outline)"
        )
        self.nodes = outlines.select("page", "site", "place", "outline.*")

    def trees(self) -> DataFrame:
        """Compute each node's entropy-based scores from the page counts of its layouts, blocks and words."""
        layout_and_blocks = (
            "inline(array_prepend(blocks, named_struct('value', layout, 'length', 0)))"
        )
        node_stats = (
            self.nodes.selectExpr("site", "node", layout_and_blocks)
            .groupBy("site", "node", "value", "length")
            .agg(*aliased_columns(n="count(*)"))
            .groupBy("site", "node")
            .agg(
                *aliased_columns(
                    pages="sum(IF(length = 0, n, 0))",
                    layouts="count_if(length = 0 AND value != 0)",
                    layout_sameness="sum(IF(length = 0, n * ln(n), 0))",
                    chars="sum(length * n)",
                    block_entropy="try_divide(sum(length * ln(n)), sum(length))",
                )
            )
        )
        messages = self.stored.frame.where("address IS NOT NULL").select(
            "address", *_WORD_FIELDS
        )
        partial_sums = apply_per_bucket(
            messages,
            self._buckets,
            _word_sums,
            "node BIGINT, uses DOUBLE, sameness DOUBLE",
        )
        word_stats = partial_sums.groupBy("node").agg(
            *aliased_columns(word_entropy="sum(sameness) / sum(uses)")
        )
        block_score, word_score = (
            f"(1 - coalesce({unit}_entropy, 0) / ln(pages + 1))"
            for unit in ("block", "word")
        )
        return node_stats.join(word_stats, "node", "left").selectExpr(
            "site",
            "node",
            "pages",
            "float((ln(pages) - layout_sameness / pages) / ln(pages + 1)) AS presentation",
            f"float(sqrt({block_score} * {word_score})) AS content",
            f"float(power({ATTENUATION}D, layouts)) AS damping",
            "float(chars / pages) AS usual_chars",
        )


def _page_key() -> Column:
    return expr(f"unhex(md5(concat(coalesce({_HOST}, ''), ' ', coalesce(html, ''))))")


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Parse each shard into one outline row per page and one word-count message per bucket."""
    for shard in rechunk_batches(batches, SHARD_BYTES):
        rows, blocks, texts, node_counts = [], [], [], []
        for site, html in zip(shard["site"].to_pylist(), shard["text"].to_pylist()):
            page = Page(html)
            node_counts.append(len(page.nodes))
            for fields, block_texts in _outline(page, site):
                rows.append(fields)
                blocks.append([(_hash(text), len(text)) for text in set(block_texts)])
                texts.append(" ".join(block_texts))
        node_ids, layouts, *field_values = np.array(rows, np.int64).T
        fields = {
            name: values.astype(np.int32)
            for name, values in zip(_PAGE_FIELDS, field_values)
        }
        nodes = struct_column(
            node=node_ids,
            layout=layouts,
            **fields,
            blocks=pa.array(blocks, _BLOCKS_TYPE),
        )
        outlines = (
            pa.table(shard)
            .drop_columns("text")
            .append_column("nodes", list_column(nodes, lengths_to_bounds(node_counts)))
        )
        messages = _pack_word_counts(
            node_ids, pa.array(texts, pa.large_string()), buckets
        )
        yield from pa.concat_tables(
            [outlines, messages], promote_options="default"
        ).to_batches()


def _outline(page: Page, site: str) -> Iterator[tuple[tuple[int, ...], list[str]]]:
    """Yield each node's id, layout hash (0 for a leaf) and :data:`_PAGE_FIELDS`, paired with its own block texts."""
    path_hashes = [_hash(site)]
    children = [[] for _ in page.nodes]
    node_texts = [[] for _ in page.nodes]
    ends = [0] * len(page.nodes)
    link_totals = [0] * len(page.nodes)
    for block_number, block in enumerate(page.blocks, 1):
        node_texts[block.node].append(block.text)
        ends[block.node] = block_number
        link_totals[block.node] += block.linked
    for node, texts in zip(page.nodes[1:], node_texts[1:]):
        path_hashes.append(_hash(node.label, path_hashes[node.parent] + node.ordinal))
        children[node.parent].append(f"{node.label}*{len(texts)}")
    for node, path_hash, child_labels, texts, end, link_total in zip(
        page.nodes, path_hashes, children, node_texts, ends, link_totals
    ):
        markup_fields = node.kind, node.role, "." in node.label, _hash(node.label) >> 32
        text_fields = node.begins, end, sum(map(len, texts)), link_total
        yield (
            path_hash,
            _hash(" ".join(child_labels)) if child_labels else 0,
            node.parent,
            *markup_fields,
            *text_fields,
        ), texts


def _pack_word_counts(node_ids: np.ndarray, texts: pa.Array, buckets: int) -> pa.Table:
    """Pack page counts per (node, word) into messages. Half of the hash picks the bucket; the other half is sent."""
    words = Words.of(texts, lower=True)
    hashes, bounds = deduplicate_segments(words.hashes, words.bounds)
    word_nodes = np.repeat(node_ids, np.diff(bounds))
    keys, key_codes = factorize(mix64(hashes ^ word_nodes.view(np.uint64)))
    key_nodes = np.empty(len(keys), np.int64)
    key_nodes[key_codes] = word_nodes
    page_counts = np.bincount(key_codes).astype(np.uint32)
    # This sort order makes every column except the word hashes highly compressible.
    order = np.lexsort((page_counts, key_nodes))
    keys = keys[order]
    key_nodes = key_nodes[order]
    page_counts = page_counts[order]
    return pack_messages(
        bucket_of(keys, buckets),
        0,
        owner=key_nodes,
        word=keys.astype(np.uint32),
        spread=page_counts,
    )


def _word_sums(_bucket: int, parcels: pa.Table) -> pa.Table:
    """Sum n and n ln n per node over its words in this bucket, where n is the word's page count."""
    node_ids, node_codes = factorize(unpack_messages(parcels, "owner", np.int64))
    keys, key_codes = factorize(
        node_codes.astype(np.int64) << 32 | unpack_messages(parcels, "word", np.uint32)
    )
    page_counts = np.bincount(key_codes, unpack_messages(parcels, "spread", np.uint32))
    sum_n, sum_n_log_n = (
        np.bincount(keys >> 32, values)
        for values in (page_counts, page_counts * np.log(page_counts))
    )
    return pa.table({"node": node_ids, "uses": sum_n, "sameness": sum_n_log_n})


def _compute_keep_masks(pages: pa.Array, threshold: float) -> pa.Array:
    """Compute a keep mask, one byte per node, from each page's scored nodes."""
    nodes = pages.flatten()
    fields = [nodes.field(name).to_numpy() for name in ScoredNode._fields]
    keep_masks = []
    for start, stop in pairwise(
        lengths_to_bounds(pages.value_lengths().to_numpy()).tolist()
    ):
        scored_nodes = list(
            map(ScoredNode, *(values[start:stop].tolist() for values in fields))
        )
        keep_masks.append(bytes(compute_keep_mask(scored_nodes, threshold)))
    return pa.array(keep_masks, pa.binary())


def _render(htmls: pa.Array, decisions: pa.Array) -> pa.Array:
    def render_page(html: str | None, keep_mask: bytes) -> str:
        return "\n".join(
            block.text for block in Page(html).blocks if keep_mask[block.node]
        )

    texts = (
        map(render_page, htmls[rows].to_pylist(), decisions[rows].to_pylist())
        for rows in chunk_slices(htmls)
    )
    return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in texts])
