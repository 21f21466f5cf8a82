"""All pages in these tests are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalcover.llm.html_extraction import extract_main_text
from pedalcover.llm.kernels.dom import Node
from pedalcover.llm.kernels.wrapper import Slot, align, match_trees
from tests.building import read_table_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, random_text
from tests.llm.plain_induction import extract_blocks

SCHEMA = "page_id bigint, url string, html string"


def assert_extracts(spark, pages_by_host, **options):
    """Check the text extracted from each page, given a mapping of host to (HTML, expected blocks) pairs."""
    cases = [
        (n, f"//{host}.test/{n}", *page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        make_documents_df(spark, [case[:3] for case in cases], SCHEMA), **options
    )
    assert_same_rows(
        extracted_df, [(n, url, "\n\n".join(blocks)) for n, url, _, blocks in cases]
    )


def random_article(rng):
    return [
        random_text(rng, 5),
        *(random_text(rng, rng.randrange(15, 50)) for _ in range(rng.randrange(1, 6))),
    ]


def render_article_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def render_non_semantic_page(blocks, has_offer=False):
    """Render a page with no semantic markup identifying the article."""
    offer = "<div><div>Half price this week</div></div>" * has_offer
    header = "<div><div>The Daily Spoke, all the news that rolls</div><div><a href>Home</a> <a href>Sport</a></div></div>"
    return f"{offer}{header}<div>{render_article_html(blocks)}<p>Thanks for reading.</p></div><p>All rights reserved.</p>"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("just  text", ["just text"]),
        (
            "<p>a &amp; b&#33; &lt;i&gt;\n c<br>d<b>e</b>f<p>g<li>h<li>i",
            ["a & b! <i> c def", "g", "h", "i"],
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z --><p>a</p>",
            ["a"],
        ),
        ("<![odd]><p>a</b></div>b<p hidden>c<p style='display: none'>d", ["ab"]),
        (
            "<header><h1>site</h1></header><article><header><h1>t</h1></header><p>a<footer>f</footer>",
            ["t", "a"],
        ),
        (
            "<article><p>a<span class=ad>buy</span></p><div class=ad-slot>x</div><form>y</form><p><a href>b",
            ["a", "b"],
        ),
        (
            "<article><p>a</p></article><div id=comments><article><p>a far longer comment</p></article></div>",
            ["a"],
        ),
        (
            "<form><div class='sidebar-layout'><h1>t</h1><p>a</p><div class=sidebar>s</div></div></form>",
            ["t", "a"],
        ),
        (
            "<div class='page has-sidebar'><p>a</p><aside>s</aside><div role=navigation>n</div></div>",
            ["a"],
        ),
        (
            "<h1>t</h1><article><p>the story</p></article><article><p>next</article>",
            ["t", "the story"],
        ),
        (
            "<div>elsewhere on the site</div><main><h1><a href>t</a></h1><p>a</p></main>",
            ["t", "a"],
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table>d</article>",
            ["a", "b", "c", "d"],
        ),
        (
            "<ul><li><a href>home</a></ul><p><a href>up</a> <a href>on</a> <a href>in</a><div><a name=top>a",
            ["a"],
        ),
        (
            "<div><h1>title</h1><p>first<p>last</div><div><p>unmarked remarks</div>",
            ["title", "first", "last"],
        ),
        pytest.param(
            "<div>" * 5000 + "deep<p>down", ["deep", "down"], id="deeply nested"
        ),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(html, blocks):
    assert extract_blocks(html) == [blocks]


def test_preserves_article_text_with_links_or_boilerplate_like_attributes(spark):
    blocks_by_body = {
        '<h2 id="market-share">Market share</h2>': ["Market share"],
        '<section id="social-impact"><h2 id="comments">Comments</h2><p>Good.</p></section>': [
            "Comments",
            "Good.",
        ],
        '<p>It closed at <span class="share-price">41 dollars</span> today.': [
            "It closed at 41 dollars today."
        ],
        '<p>A <span class="share">third</span> is ours.': ["A third is ours."],
        '<ul><li><a href="/map">The map</a><li>Plain</ul>': ["The map", "Plain"],
        '<table><tr><td><a href="/elm">Elm Street</a><td class="comments">Steep</table>': [
            "Elm Street",
            "Steep",
        ],
        "<p>See <a href=a>routes</a>, <a href=b>prices</a> and <a href=c>docks</a>.": [
            "See routes, prices and docks."
        ],
        '<div class="share-buttons">Share this</div><div id="comments"><p>First!</p></div>': [],
    }
    pages = [
        (
            f"<{tag}><h1>Title</h1><p>Before.</p>{body}<p>After.</p></{tag}>",
            ["Title", "Before.", *blocks, "After."],
        )
        for body, blocks in blocks_by_body.items()
        for tag in ("article", "main", "div")
    ]
    pages += [
        (f"<article><h1>Title</h1>{body}</article>", ["Title", *blocks])
        for body, blocks in blocks_by_body.items()
    ]
    pages += [
        (
            '<h1>Title</h1><article class="post comments-open"><p>The story.</p></article>',
            ["Title", "The story."],
        ),
        (
            '<article><h1><a href="/x">Why <em>bikes</em> win</a></h1><p>They do.',
            ["Why bikes win", "They do."],
        ),
        (
            "<article><p>one tale</p></article><article><p>its twin</p></article>",
            ["one tale"],
        ),
    ]
    assert_extracts(spark, {f"host{n}": [page] for n, page in enumerate(pages)})


def test_nesting_depth_does_not_affect_extracted_text(spark):
    rng = random.Random(24)
    articles = [random_article(rng) for _ in range(3)]
    pages_by_host = {}
    for depth in (10, 59, 5000):
        form = "<form><article><h1>Title</h1><p>The story.</p></article></form>"
        pages_by_host[f"form{depth}"] = [
            ("<div>" * depth + form, ["Title", "The story."])
        ]
        pages_by_host[f"unmarked{depth}"] = [
            ("<div>" * depth + render_non_semantic_page(blocks), blocks)
            for blocks in articles
        ]
    assert_extracts(spark, pages_by_host)


def test_aligns_deep_and_wide_trees():
    rng = random.Random(25)
    articles = [[random_text(rng, 3) for _ in range(100 * 24)] for _ in range(2)]
    level = "<div>" + "<h2>{}</h2><p>{}</p>" * 12
    assert (
        extract_blocks(
            *((level * 100).format(*blocks) + "<p>Follow us!" for blocks in articles)
        )
        == articles
    )


def test_preserves_constant_headings_above_varying_text():
    rng = random.Random(26)
    recipes = [
        [
            random_text(rng, 4),
            "Ingredients",
            random_text(rng, 20),
            "Method",
            random_text(rng, 40),
        ]
        for _ in range(8)
    ]
    layout = "<article><h1>{}</h1><h2>{}</h2><p>{}</p><h2>{}</h2><p>{}</p><h2>About us</h2><p>We cook.</p></article>"
    assert extract_blocks(*(layout.format(*blocks) for blocks in recipes)) == recipes


def test_packed_wrapper_keeps_constant_texts_and_omits_infrequent_repeats():
    trees = [
        Node("body", [], [Node("div", ["All rights reserved.", f"advert {n // 2}"])])
        for n in range(400)
    ]
    assert align(trees)[0].packed() == [
        ["body", [], 1],
        ["div", ["All rights reserved."], 0],
    ]


def test_wrapper_induction_extracts_sample_articles_without_semantic_markup(
    spark, data_root
):
    pages, articles = [], {}
    for page in read_table_rows(data_root / "sf0.1", "pages"):
        article_html = re.search(
            "<article>(.*)</article>", page["html"], re.DOTALL
        ).group(1)
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        articles[page["page_id"]] = "\n\n".join(filter(None, blocks))
        stripped_html = re.sub(
            r"<(/?)(nav|footer|div)\b[^>]*>",
            r"<\1div>",
            re.sub(r"</?(article|a)\b[^>]*>", "", page["html"]),
        )
        pages.append(
            (
                page["page_id"],
                "//one-layout.test",
                re.sub("&copy; .*? ", "", stripped_html),
            )
        )

    def exact_match_rate(df):
        return sum(
            row.text == articles[row.page_id] for row in extract_main_text(df).collect()
        ) / len(pages)

    single_host_df = make_documents_df(spark, pages, SCHEMA)
    assert exact_match_rate(single_host_df) > 0.98
    assert exact_match_rate(single_host_df.withColumn("url", F.lit(None))) < 0.02


def test_removes_boilerplate_shared_across_pages():
    rng = random.Random(11)
    articles = [random_article(rng) for _ in range(8)]
    assert (
        "Thanks for reading."
        in extract_blocks(render_non_semantic_page(articles[0]))[0]
    )
    assert (
        extract_blocks(
            *(
                render_non_semantic_page(blocks, n % 2)
                for n, blocks in enumerate(articles)
            )
        )
        == articles
    )
    assert (
        extract_blocks(
            *(
                f"<article>{render_article_html(blocks)}<p>Follow us!</p></article>"
                for blocks in articles
            )
        )
        == articles
    )


@pytest.mark.parametrize("sections", [20, 400])
@pytest.mark.parametrize("place", [0, 8])
def test_removes_shared_footer_from_long_article_among_short_ones(sections, place):
    rng = random.Random(19)
    articles = [random_article(rng) for _ in range(8)]
    bodies = [render_article_html(blocks) for blocks in articles]
    section_blocks = [
        (random_text(rng, 4), random_text(rng, 20)) for _ in range(sections)
    ]
    articles.insert(
        place, ["title", *(block for section in section_blocks for block in section)]
    )
    bodies.insert(
        place,
        "<h1>title</h1>"
        + "".join(
            f"<h2>{heading}</h2><p>{text}</p>" for heading, text in section_blocks
        ),
    )
    assert (
        extract_blocks(
            *(f"<article>{body}<p>Follow us!</p></article>" for body in bodies)
        )
        == articles
    )


@pytest.mark.parametrize("widths", [(5, 7), (3, 90), (90, 3), (40, 120), (120, 40)])
def test_tree_matching_finds_maximum_mapping_for_any_sibling_count(widths):
    rng = random.Random(20)

    def random_tree(depth):
        children = [
            random_tree(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        return Node(
            rng.choice("abc"), [] if children else [random_text(rng, 1, 20)], children
        )

    def to_slot(node):
        return Slot(
            node.label,
            texts=Counter(node.texts),
            children=[to_slot(child) for child in node.children],
        )

    def max_mapping_size(left, right):
        dp = Counter()
        for (i, a), (j, b) in product(
            enumerate(left.children), enumerate(right.children)
        ):
            dp[i, j] = max(
                dp[i - 1, j], dp[i, j - 1], dp[i - 1, j - 1] + max_mapping_size(a, b)
            )
        return (
            mapping_size(left, right, None) + max(dp.values(), default=0)
            if left.label == right.label
            else 0
        )

    def mapping_size(left, right, pairs):
        assert left.label == right.label
        size = 1 + bool(set(left.texts) & set(right.texts))
        while pairs:
            pairs, i, j, child_pairs = pairs
            assert not pairs or pairs[1] < i and pairs[2] < j
            size += mapping_size(left.children[i], right.children[j], child_pairs)
        return size

    for _ in range(5):
        left, right = (
            Node("body", [], [random_tree(2) for _ in range(width)]) for width in widths
        )
        size, pairs = match_trees(to_slot(left), right)
        assert size == mapping_size(left, right, pairs) == max_mapping_size(left, right)


def test_removes_rotating_boilerplate():
    rng = random.Random(17)
    articles = [random_article(rng) for _ in range(12)]
    ads = [random_text(rng, 12) for _ in range(4)]
    pages = (
        f"<div>{ads[n % 4]}</div>{render_article_html(blocks)}"
        for n, blocks in enumerate(articles)
    )
    assert extract_blocks(*pages) == articles


def test_duplicate_articles_and_shared_lines_are_not_boilerplate():
    rng = random.Random(12)
    original = [random_text(rng, 30) for _ in range(5)]
    shared_line = random_text(rng, 8)
    duplicate_articles = [original] * 3 + [
        [*original[:4], random_text(rng, 30)] for _ in range(7)
    ]
    shared_line_articles = [
        [shared_line, shared_line, *random_article(rng)] for _ in range(3)
    ]
    for articles in (duplicate_articles, shared_line_articles):
        assert (
            extract_blocks(
                *(
                    f"<article>{render_article_html(blocks)}</article>"
                    for blocks in articles
                )
            )
            == articles
        )


fragments = [
    *"<p> </p> <div> </div> <article> <nav> </nav> <a> <li> <h1> <form> < <! <![ --> &# x".split(),
    " y",
]


@given(
    st.lists(st.lists(st.sampled_from(fragments), max_size=30).map("".join), max_size=4)
)
def test_malformed_html_yields_non_empty_trimmed_blocks(pages):
    assert all(
        block and block == " ".join(block.split())
        for blocks in extract_blocks(*pages)
        for block in blocks
    )


def test_handles_large_host_and_edge_case_rows(spark, either_join):
    rng = random.Random(13)
    articles = [random_article(rng) for _ in range(120)]
    urls = [
        f"{rng.choice(['http://Spoke.test', 'https://me@spoke.test:443'])}/{n}"
        for n in range(120)
    ]
    cases = [
        (n, urls[n], render_non_semantic_page(blocks), "\n\n".join(blocks))
        for n, blocks in enumerate(articles)
    ]
    long_html = "".join(f"<h2>h{n}</h2><p>p{n}</p>" for n in range(3000))
    cases += [
        (n, "//long.test", long_html, "\n\n".join(f"h{n}\n\np{n}" for n in range(3000)))
        for n in (300, 301)
    ]
    cases += [cases[0], (200, urls[0], None, ""), (201, "no address", "", "")]
    cases += [(None, None, "<p>a&#" + "1" * 5000, "a\ufffd")] * 2
    pages_df = make_documents_df(spark, [case[:3] for case in cases], SCHEMA)
    assert_same_rows(
        extract_main_text(pages_df, cohort_pages=30),
        [(n, url, text) for n, url, _, text in cases],
    )


def test_rare_layout_extraction_is_independent_of_host_size(spark):
    rng = random.Random(21)
    articles = [random_article(rng) for _ in range(1000)]
    rare_pages = [
        (render_non_semantic_page(blocks, n % 2), blocks)
        for n, blocks in enumerate(articles[:4])
    ]
    common_pages = [
        (f"<article>{render_article_html(blocks)}</article>", blocks)
        for blocks in articles[4:]
    ]
    assert_extracts(
        spark,
        {"small": rare_pages + common_pages[:10], "hot": rare_pages + common_pages},
    )


def test_removes_boilerplate_repeated_across_cohorts(spark):
    rng = random.Random(22)
    articles = [random_article(rng) for _ in range(600)]
    ads = [random_text(rng, 12) for _ in range(200)]
    pages = [
        (f"<div>{ads[n % 200]}</div>{render_article_html(blocks)}", blocks)
        for n, blocks in enumerate(articles)
    ]
    assert_extracts(spark, {"spoke": pages})


@pytest.mark.parametrize("cohort_pages", [3, 48])
def test_cohort_alignment_matches_whole_host_alignment(spark, cohort_pages):
    rng = random.Random(23)
    articles = [random_article(rng) for _ in range(12)]
    original = [random_text(rng, 30) for _ in range(5)]
    near_duplicates = [
        [*original[: n % 5], random_text(rng, 30), *original[n % 5 + 1 :]]
        for n in range(200)
    ]
    sections = [
        "".join(
            f"<h2>{random_text(rng, 4)}</h2><p>{random_text(rng, 9)}"
            for _ in range(4 * n)
        )
        for n in range(12)
    ]
    pages_by_host = {
        "copies": [
            f"<div>{n}</div>{render_article_html(blocks)}"
            for blocks in articles
            for n in range(3)
        ],
        "edited": [
            f"<article>{render_article_html(blocks)}</article>"
            for blocks in near_duplicates
        ],
        "sharing": [
            f"<article>{render_article_html(blocks)}<p>A shared line.</article>"
            for blocks in articles[:4]
        ],
        "long": [
            f"<article>{render_article_html(blocks)}{extra_html}<p>Follow us!"
            for blocks, extra_html in zip(articles, sections)
        ],
        "offers": [
            render_non_semantic_page(blocks, n % 2) for n, blocks in enumerate(articles)
        ],
        "lone": [render_non_semantic_page(articles[0])],
    }
    expected = {
        host: list(zip(pages, extract_blocks(*pages)))
        for host, pages in pages_by_host.items()
    }
    assert_extracts(spark, expected, cohort_pages=cohort_pages)


def test_heavily_duplicated_row_is_spread_across_partitions_and_aligned_once(
    spark, configure, either_join
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(18)
    articles = [random_article(rng) for _ in range(8)]
    page_ids = [None, None, *range(6)]
    cases = [
        (n, "//spoke.test", render_non_semantic_page(blocks), "\n\n".join(blocks))
        for n, blocks in zip(page_ids, articles)
    ]
    cases += [cases[0]] * 800
    extracted_df = extract_main_text(
        make_documents_df(spark, [case[:3] for case in cases], SCHEMA).repartition(8)
    )
    assert_same_rows(extracted_df, [(n, url, text) for n, url, _, text in cases])
    assert (
        max(
            row_count
            for _, row_count in extracted_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 500
    )


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(make_documents_df(spark, [], SCHEMA)).collect() == []
