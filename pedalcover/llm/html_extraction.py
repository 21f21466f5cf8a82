"""Extract the main text of web pages using per-host wrapper induction.

Pages are parsed without a shuffle. Alignment works on page outlines: the DOM structure plus hashes of the
texts that recur on the host. Distinct outlines are aligned in cohorts of bounded size, and the resulting
wrappers are merged recursively until each host has one. Slot and text frequencies are then computed over all
of the host's non-duplicate pages: constant text is classified as template, and varying text as content.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.kernels import wrapper
from pedalcover.llm.kernels.dom import Node, parse
from pedalcover.llm.kernels.wrapper import serialize_tree, text_hash
from pedalcover.llm.rows import column, releasing_shuffles, text_or_empty
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import get_table_size, stage_table

# `page` is a hash of the tree, so rows with identical trees count as one page. `text` is a hash of a block's text.
_PAGE = ["host", "page"]
_TEXT = ["host", "text"]
_SLOT = ["host", "slot"]

# `sizes` counts each node's distinct texts. `chars` is a block's contribution to the page's distinctive text length.
_PARSED_SCHEMA = (
    "page bigint, tree string, shape string, sizes array<int>, most_shared double, "
    "blocks array<struct<node: int, text: bigint, in_article: boolean, chars: int>>"
)

# Growth factor, per duplicate detection iteration, of the range of candidate pages searched for each text.
_REACH_FACTOR = 16


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 48,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the main text of each page, returning one (page_id, url, text) row per input row.

    The text consists of the article's blocks in document order, separated by blank lines, with character
    references decoded and whitespace collapsed. Elements marked up as boilerplate (menus, ads, comments, etc.)
    are removed, as is text that is constant across the host's pages. Within the article, blocks are never
    dropped because of links or ids, and a constant heading is kept if it precedes varying text.
    `cohort_pages` is the mean number of trees aligned together; frequencies always cover the whole host.

    Null or empty HTML yields empty text; malformed, very long and deeply nested HTML is parsed in full. If
    article elements tie on length, the first is used. Extraction relies on markup alone when the URL is null or
    has no host, or when the host has only one page. Duplicate rows and duplicate pages each get their text and
    do not cause it to be classified as template. Ids may be null. Empty input yields an empty result, and other
    columns are ignored.
    """
    html_df = pages.select(
        column(id_column).alias("page_id"),
        column(url_column).cast("string").alias("url"),
        F.make_valid_utf8(text_or_empty(html_column)).alias("html"),
    )

    @F.arrow_udf("string")
    def extract_text_udf(trees: pa.Array, nodes: pa.Array, texts: pa.Array) -> pa.Array:
        templates = (
            set(zip(node_ids.as_py() or [], hashes.as_py() or []))
            for node_ids, hashes in zip(nodes, texts)
        )
        return pa.array(
            [
                _extract_page_text(tree.as_py(), template)
                for tree, template in zip(trees, templates)
            ],
            pa.string(),
        )

    parsed = stage_table(_parse_pages(html_df))
    with releasing_shuffles(pages.sparkSession):
        distinct = stage_table(
            parsed.where("host IS NOT NULL")
            .drop("page_id", "url", "tree")
            .dropDuplicates(_PAGE)
        )
        templates = stage_table(
            _find_template_blocks(
                _with_slots(distinct, _find_duplicate_pages(distinct), cohort_pages)
            )
        )
    joined = lookup_join(
        parsed.select("page_id", "url", "tree", *_PAGE),
        templates,
        _PAGE,
        ["nodes", "texts"],
        "left",
    )
    return joined.select(
        "page_id", "url", extract_text_udf("tree", "nodes", "texts").alias("text")
    )


def _parse_page(html: str) -> tuple:
    """Parse one page into a tuple matching _PARSED_SCHEMA."""
    page = parse(html)
    tree = serialize_tree(page)
    article = wrapper.find_article_element(page)
    article_nodes = set(article.walk()) if article else set()
    uncounted, max_shared_chars = wrapper.distinctive_texts(page, article)
    sizes, blocks = [], []
    for node_id, node in enumerate(page.walk()):
        texts, node.texts = dict.fromkeys(node.texts), []
        sizes.append(len(texts))
        blocks += [
            (
                node_id,
                text_hash(text),
                node in article_nodes,
                len(text) * (text in uncounted),
            )
            for text in texts
        ]
        uncounted.difference_update(texts)
    return text_hash(tree), tree, serialize_tree(page), sizes, max_shared_chars, blocks


def _extract_page_text(tree: str, template: set[tuple[int, int]]) -> str:
    page = Node.unpacked(json.loads(tree))
    non_template_texts = {
        node: [
            text
            for text in node.texts
            if not template or (node_id, text_hash(text)) not in template
        ]
        for node_id, node in enumerate(page.walk())
    }
    return "\n\n".join(
        wrapper.content(page, wrapper.find_article_element(page), non_template_texts)
    )


def _parse_pages(html_df: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_udf(htmls: pa.Array) -> pa.Array:
        return pa.array([_parse_page(html.as_py()) for html in htmls], arrow_type)

    parsed = html_df.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        parse_udf("html").alias("parsed"),
    )
    return parsed.select("page_id", "url", "host", "parsed.*")


def _find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Find pages that share more than `most_shared` characters with a single earlier page on the same host.

    The earlier page must contain one of the duplicate's rarest texts, so only those are probed (prefix
    filtering). Candidates are checked earliest first, in growing batches, and a page is no longer probed once
    it is confirmed as a duplicate. This avoids an all-pairs comparison within large duplicate clusters.
    """
    blocks = pages.select(*_PAGE, "most_shared", F.inline("blocks")).where("chars > 0")
    doc_freqs = (
        blocks.groupBy(*_TEXT)
        .agg(*aliased_exprs(holders="count(*)", first="min(page)"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy(*_PAGE).orderBy(F.desc("holders"), "text")
    is_rare = F.sum("chars").over(frequency_window) > F.col("most_shared")
    # Pages are ordered by hash, so the hash estimates a page's rank among the pages containing a text.
    shared = lookup_join(blocks, doc_freqs, _TEXT, ["holders", "first"]).select(
        *_PAGE,
        "text",
        "chars",
        "most_shared",
        (is_rare & F.expr("first < page")).alias("is_probe"),
        *aliased_exprs(place="holders * (page / pow(2, 64) + 0.5D)"),
    )
    shared = stage_table(shared)
    by_page = shared.groupBy(*_PAGE, "most_shared").agg(
        *aliased_exprs(held="collect_list(struct(text, chars))")
    )
    by_page = stage_table(
        by_page.select(
            *_PAGE,
            "most_shared",
            *aliased_exprs(texts="held.text", lengths="held.chars"),
        )
    )
    maps_sql = "map_from_arrays(texts, lengths), map_from_arrays(others, others)"
    overlap_sql = f"map_values(map_zip_with({maps_sql}, (text, chars, other) -> if(other IS NULL, 0, coalesce(chars, 0))))"

    duplicates = stage_table(pages.select(_PAGE).limit(0))
    probes = stage_table(shared.where("is_probe"))
    rank_start, rank_stop = 0, _REACH_FACTOR
    while get_table_size(probes).rows:
        candidates = shared.where(
            f"place >= {rank_start} AND place < {rank_stop}"
        ).select(*_TEXT, "page")
        pairs = lookup_join(probes, candidates, _TEXT, {"earlier": "page"}).where(
            "earlier < page"
        )
        pairs = stage_table(pairs.select(*_PAGE, "earlier").distinct())
        pairs = lookup_join(
            pairs, by_page, {"host": "host", "earlier": "page"}, {"others": "texts"}
        )
        pairs = lookup_join(pairs, by_page, _PAGE, ["texts", "lengths", "most_shared"])
        confirmed = pairs.where(
            f"aggregate({overlap_sql}, 0L, (total, chars) -> total + chars) > most_shared"
        )
        duplicates = stage_table(duplicates.union(confirmed.select(_PAGE).distinct()))
        probes = stage_table(
            lookup_join(
                probes.where(f"place >= {rank_stop}"), duplicates, _PAGE, how="anti"
            )
        )
        rank_start = rank_stop
        rank_stop = rank_stop * _REACH_FACTOR
    return duplicates


def _with_slots(
    pages: DataFrame, duplicates: DataFrame, cohort_pages: int
) -> DataFrame:
    """Add `is_witness` (true for non-duplicates), recurring blocks and each node's host wrapper slot to each page."""
    pages = lookup_join(pages, duplicates, _PAGE, {"copy": "page"}, "left").withColumn(
        "is_witness", F.isnull("copy")
    )
    blocks = pages.select(*_PAGE, "is_witness", F.inline("blocks"))
    recurring_texts = (
        blocks.where("is_witness").groupBy(*_TEXT).count().where("count > 1")
    )
    recurring = lookup_join(blocks, recurring_texts, _TEXT, how="semi").groupBy(*_PAGE)
    recurring = recurring.agg(
        *aliased_exprs(
            recurring="sort_array(collect_list(struct(node, text, in_article)))"
        )
    )
    page_outlines = pages.select(*_PAGE, "is_witness", "shape", "sizes").join(
        recurring, _PAGE, "left"
    )
    page_outlines = stage_table(
        page_outlines.withColumn("outline", F.xxhash64("shape", "recurring"))
    )

    outlines = page_outlines.select(
        "host",
        "outline",
        *aliased_exprs(layout="xxhash64(shape)", tree="shape"),
        "recurring",
    )
    slots = _assign_slots(
        stage_table(outlines.dropDuplicates(["host", "outline"])), max(cohort_pages, 2)
    )
    return stage_table(
        lookup_join(page_outlines.drop("shape"), slots, ["host", "outline"], ["slots"])
    )


def _assign_slots(
    outlines: DataFrame, cohort_size: int, by_layout: bool = True
) -> DataFrame:
    """Map the nodes of each distinct outline to slots in its host's merged wrapper.

    Outlines with the same layout are aligned first. Cohort wrappers become the outlines of the next recursion level.
    """
    group_keys = ["host", "layout"] if by_layout else ["host"]
    cohort_counts = outlines.groupBy(*group_keys).agg(
        *aliased_exprs(cohorts=f"ceil(count(*) / {cohort_size})")
    )
    oversized_groups = stage_table(cohort_counts.where("cohorts > 1"))
    cohort_id = F.xxhash64(*group_keys, F.expr("pmod(outline, coalesce(cohorts, 1))"))
    assigned = lookup_join(
        outlines, oversized_groups, group_keys, ["cohorts"], "left"
    ).withColumn("cohort", cohort_id)
    schema = (
        "host string, outline bigint, cohort bigint, slots array<int>, wrapper string"
    )
    aligned = stage_table(
        assigned.groupBy("host", "cohort").applyInArrow(_align_cohort, schema)
    )
    if not by_layout and not get_table_size(oversized_groups).rows:
        return aligned.select("host", "outline", "slots")

    wrappers = aligned.where("wrapper IS NOT NULL").select(
        "host", *aliased_exprs(outline="cohort", tree="wrapper")
    )
    parent_slots = _assign_slots(wrappers, cohort_size, by_layout=False)
    joined = lookup_join(
        aligned.drop("wrapper"),
        parent_slots,
        {"host": "host", "cohort": "outline"},
        {"above": "slots"},
    )
    return joined.select(
        "host", "outline", *aliased_exprs(slots="transform(slots, slot -> above[slot])")
    )


def _align_cohort(cohort: pa.Table) -> pa.Table:
    """Align a cohort's outlines and return their slots. Only the first row contains the merged wrapper."""
    cohort = cohort.sort_by([("tree", "ascending"), ("outline", "ascending")])
    trees = []
    for outline in cohort.to_pylist():
        trees.append(Node.unpacked(json.loads(outline["tree"])))
        nodes = list(trees[-1].walk())
        for block in outline.get("recurring") or []:
            nodes[block["node"]].texts.append(str(block["text"]))
    merged, slots = wrapper.align(trees)
    result = cohort.select(["host", "outline", "cohort"]).append_column(
        "slots", pa.array(slots, pa.list_(pa.int32()))
    )
    return result.append_column(
        "wrapper",
        pa.array([serialize_tree(merged)] + [None] * (len(trees) - 1), pa.string()),
    )


def _find_template_blocks(pages: DataFrame) -> DataFrame:
    """Find each page's template blocks using host-level frequencies. Pages without any are omitted."""
    blocks_sql = "transform(recurring, b -> struct(b.node, b.text, b.in_article, slots[b.node] AS slot))"
    blocks = pages.select(*_PAGE, "is_witness", F.inline(F.expr(blocks_sql)))
    text_counts = (
        blocks.where("is_witness")
        .groupBy(*_SLOT, "text")
        .agg(*aliased_exprs(showing="count(*)"))
    )
    text_counts = stage_table(text_counts.where("showing > 1"))
    nodes = pages.where("is_witness").selectExpr(
        "host", "inline(arrays_zip(slots, sizes)) AS (slot, size)"
    )
    slot_stats = nodes.groupBy(*_SLOT).agg(
        *aliased_exprs(pages="count(*)", shown="sum(size)")
    )
    slot_stats = slot_stats.join(
        text_counts.groupBy(*_SLOT).agg(*aliased_exprs(recurring="sum(showing)")), _SLOT
    )

    is_constant = F.col("showing") >= wrapper.CONSTANT_SHARE * F.col("pages")
    is_rotating = F.expr(
        f"pages >= {wrapper.MIN_PAGES_OF_ROTATION} AND 2 * recurring > shown"
    )
    template_flags = lookup_join(
        text_counts, slot_stats, _SLOT, ["pages", "shown", "recurring"]
    ).select(
        *_SLOT,
        "text",
        (is_constant & (F.col("showing") >= wrapper.MIN_PAGES_IN_ARTICLE)).alias(
            "inside"
        ),
        ((is_constant | is_rotating) & (F.col("showing") >= wrapper.MIN_PAGES)).alias(
            "outside"
        ),
    )
    flagged = lookup_join(
        blocks,
        template_flags.where("inside OR outside"),
        [*_SLOT, "text"],
        ["inside", "outside"],
    )
    template_blocks = flagged.where("if(in_article, inside, outside)")
    by_page = template_blocks.groupBy(*_PAGE).agg(
        *aliased_exprs(template="collect_list(struct(node, text))")
    )
    return by_page.select(
        *_PAGE, *aliased_exprs(nodes="template.node", texts="template.text")
    )
