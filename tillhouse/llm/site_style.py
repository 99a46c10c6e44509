"""Extract the main text of web pages with a site style tree (based on Yi, Liu and Li, 2003).

A host's pages are aggregated into one tree of per-node counts. A node's presentation importance is
the entropy of its layouts across pages, and its content importance is one minus the mean entropy of
its text blocks across pages. Boilerplate with the same layout and text on every page scores near 0. For
each page, both scores are combined with markup priors and low-scoring subtrees are pruned (see ``pruning``).

Duplicates and near-duplicates count as one page. Otherwise an article crawled several times would be
misclassified as a template.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.llm.batches import Columns, map_batches, python_values, slices
from tillhouse.llm.frames import digest, deduplicate_by_signatures, quoted, stage
from tillhouse.llm.html_tree import Page
from tillhouse.llm.pruning import Importance, main_text
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.joins import lookup

# Minimum number of distinct pages a node must appear on to be in its site's tree, regardless of site size.
MIN_PAGES = 3
# A page's words are hashed into buckets, and pages with an identical bucket are near-duplicates. Pages that
# differ in fewer words than there are buckets therefore count as one, regardless of template size.
FINGERPRINT_PARTS = 8
MIN_PART_WORDS = 3

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_OUTLINE_SCHEMA = "host string, page binary, parts array<long>, seen array<struct<node long, is_text boolean, value long>>"


def site_style_trees(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the full ``tree`` per ``host``, with each node's key, layout count and two importance scores.

    Intended for inspection, since row size grows with the host. Extraction never collects all of a host's nodes.
    """
    return _collect_trees(
        _aggregate_site_nodes(_build_outlines(pages, url_column, html_column)), "host"
    )


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and ``text``, the main text blocks joined by a single space.

    Null or empty HTML yields empty text, and pages are never truncated. If a page has several articles,
    all are kept. If its URL has no host, or the host has too few distinct pages for a tree, the page is
    scored on markup and subtree sizes alone. Ids are passed through, so null or duplicate ids are allowed.
    A site consisting only of duplicates or near-duplicates of one page keeps that page's text.

    Each page is joined only to its own nodes in the site tree, so memory is bounded by page size, not host size.
    """
    outlines = stage(_build_outlines(pages, url_column, html_column))
    page_nodes = (
        outlines.select("host", "page", inline("seen"))
        .filter("NOT is_text")
        .select("host", "page", "node")
    )
    scored_nodes = lookup(
        page_nodes,
        {("host", "node"): stage(_aggregate_site_nodes(outlines))},
        spread_by="page",
    )
    trees = stage(
        _collect_trees(scored_nodes.filter("layouts IS NOT NULL"), "host", "page")
    )
    keyed_pages = pages.select(
        quoted(id_column).cast("long").alias("id"),
        quoted(url_column).alias("url"),
        quoted(html_column).alias("html"),
        _extract_host(url_column).alias("host"),
        digest(quoted(html_column)).alias("page"),
    )
    with_trees = lookup(
        keyed_pages, {("host", "page"): trees}, spread_by=("id", "url")
    ).drop("host", "page")
    extract = partial(_extract_text_batches, min_importance=min_importance)
    return map_batches(with_trees, extract, "id long, url string, text string").toDF(
        id_column, url_column, "text"
    )


def _extract_host(url_column: str) -> Column:
    return lower(regexp_extract(trim(quoted(url_column)), _HOST_PATTERN, 1))


def _build_outlines(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Return layouts and texts (``seen``) and fingerprints (``parts``) per ``host`` and ``page`` (the HTML digest)."""
    with_host = pages.select(
        _extract_host(url_column).alias("host"), quoted(html_column).alias("html")
    ).filter("host != ''")
    return map_batches(
        with_host.withColumn("page", digest("html")),
        _extract_page_features,
        _OUTLINE_SCHEMA,
    ).distinct()


def _aggregate_site_nodes(outlines: DataFrame) -> DataFrame:
    """Return one row per ``host`` and tree ``node``, using aggregations so no single task holds a large host."""
    keyed = outlines.withColumn("key", xxhash64("host", "page"))
    signatures = array_append(
        transform("parts", lambda part: xxhash64("host", part)), col("key")
    )
    distinct_pages = deduplicate_by_signatures(
        keyed.withColumn("marks", signatures), "key", "marks"
    )
    features = keyed.join(distinct_pages, "key", "left_semi").select(
        "host", inline("seen")
    )
    counts = features.groupBy("host", "node", "is_text", "value").agg(
        count("*").alias("pages")
    )
    is_text = col("is_text")
    entropy_term = col("pages") * log("pages")
    nodes = counts.groupBy("host", "node").agg(
        F.sum(when(~is_text, col("pages"))).alias("support"),
        count_if(~is_text).alias("layouts"),
        F.sum(when(~is_text, entropy_term)).alias("layout_mass"),
        (F.sum(when(is_text, entropy_term)) / F.sum(when(is_text, col("pages")))).alias(
            "text_spread"
        ),
    )
    presentation = 1 - col("layout_mass") / col("support") / log("support")
    content = 1 - coalesce("text_spread", lit(0.0)) / log("support")
    frequent_nodes = nodes.filter(col("support") >= MIN_PAGES)
    return frequent_nodes.select(
        "host",
        "node",
        "layouts",
        presentation.alias("presentation"),
        content.alias("content"),
    )


def _collect_trees(nodes: DataFrame, *keys: str) -> DataFrame:
    return nodes.groupBy(*keys).agg(
        collect_list(struct("node", *Importance._fields)).alias("tree")
    )


def _extract_page_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Extract each page's fingerprints, plus one layout and all distinct texts per node."""
    for batch in slices(batches, "html"):
        outlines, full_texts = [], []
        for html in python_values(batch["html"]):
            page = Page(html or "")
            layouts = {node.key: node for node in page.nodes if page.blocks}
            texts = {
                (page.nodes[block.node].key, True, block.content)
                for block in page.blocks
            }
            # Use a deterministic order so duplicate pages produce identical rows.
            outlines.append(
                [(key, False, node.style) for key, node in layouts.items()]
                + sorted(texts)
            )
            full_texts.append(" ".join(block.text for block in page.blocks))
        yield [
            batch["host"],
            batch["page"],
            _part_fingerprints(TokenizedTexts(pa.array(full_texts, pa.string()))),
            outlines,
        ]


def _part_fingerprints(tokens: TokenizedTexts) -> list[np.ndarray]:
    """Return each text's sum of word hashes per bucket, skipping buckets with fewer than ``MIN_PART_WORDS`` words."""
    hashes = tokens.entry_hashes()[tokens.ids].view(np.int64)
    n_buckets = len(tokens.counts) * FINGERPRINT_PARTS
    buckets = tokens.owner * FINGERPRINT_PARTS + hashes % FINGERPRINT_PARTS
    sums = np.zeros(n_buckets, np.int64)
    np.add.at(sums, buckets, hashes)
    has_min_words = np.bincount(buckets, minlength=n_buckets) >= MIN_PART_WORDS
    return [
        row[mask]
        for row, mask in zip(
            sums.reshape(-1, FINGERPRINT_PARTS),
            has_min_words.reshape(-1, FINGERPRINT_PARTS),
        )
    ]


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], min_importance: float
) -> Iterator[Columns]:
    for batch in slices(batches, "html"):
        keys, *fields = map(python_values, batch["tree"].flatten().flatten())
        nodes, sizes = zip(keys, map(Importance, *fields)), python_values(
            batch["tree"].value_lengths().fill_null(0)
        )
        texts = [
            main_text(Page(html or ""), dict(islice(nodes, size)), min_importance)
            for html, size in zip(python_values(batch["html"]), sizes)
        ]
        yield [batch["id"], batch["url"], texts]
