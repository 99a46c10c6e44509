"""Tests for main-text extraction on synthetic HTML pages."""

import math
import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from tests.llm.support import collect_sorted, generate_text
from tillhouse.llm import queries, site_style
from tillhouse.llm.html_tree import Page
from tillhouse.llm.pruning import Importance, main_text
from tillhouse.llm.site_style import extract_main_text, site_style_trees
from tillhouse.operators.joins import lookup
from tillhouse.operators.literals import literal_rows

STORY = generate_text(900, 300)
OTHER_STORY = generate_text(901, 300)
BOILERPLATE = generate_text(902, 120)


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return literal_rows(spark, rows_with_ids, "page_id long, url string, html string")


def make_non_semantic_page(seed: int) -> str:
    """Build a page with no semantic markup to identify the article block."""
    return (
        "<div><div>Home</div><div>Everything about our shop and its long history</div></div>"
        f"<div><h2>Title {seed}</h2><p>{generate_text(seed, 30)}<p>{generate_text(seed + 100, 20)}</div>"
        f"<div><p>All prices include tax. We ship to forty countries within a week.</p><div>{seed}</div></div>"
    )


def extract_site_texts(spark, htmls: list[str]) -> list[str]:
    pages_df = pages(
        spark, [(f"https://site.example/{i}", html) for i, html in enumerate(htmls)]
    )
    return [
        row["text"] for row in collect_sorted(extract_main_text(pages_df), "page_id")
    ]


def reference_site_tree(htmls: list[str]) -> dict[int, Importance]:
    """Build a site style tree from distinct pages, computing each entropy directly from its definition."""
    style_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    for page in map(Page, htmls):
        for key, style in {node.key: node.style for node in page.nodes}.items():
            style_counts[key][style] += 1
        for key, text in {
            (page.nodes[block.node].key, block.text) for block in page.blocks
        }:
            text_counts[key][text] += 1

    def entropy(counts: list[int], base: int) -> float:
        return -sum(
            count / sum(counts) * math.log(count / sum(counts), base)
            for count in counts
        )

    tree = {}
    for key, styles in style_counts.items():
        if (support := styles.total()) >= site_style.MIN_PAGES:
            entropies = [
                entropy([1] * num_pages, support)
                for num_pages in text_counts[key].values()
                for _ in range(num_pages)
            ]
            content_importance = 1 - sum(entropies) / max(len(entropies), 1)
            tree[key] = Importance(
                len(styles), entropy(list(styles.values()), support), content_importance
            )
    return tree


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c<br>d &amp;lt; &#233;\n e</p><p>1 < 2", "abc d &lt; é e 1 < 2"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            '<header>Site</header><nav>n</nav><div class="top-ad">buy</div><p>kept<form>f</form><footer>f',
            "kept",
        ),
        (
            '<div class="has-sidebar"><article><header><h1>H</h1></header><p>kept</article></div><p>x',
            "H kept",
        ),
        (
            '<article><p>kept <a href=x>link</a><button>b</button><div id="comments"><article>c</article>',
            "kept link",
        ),
        (
            "<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><table><tr><td>a<td>b</table><p hidden>h",
            "a b",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a href='", "deep"),
    ],
    ids=["blocks", "markup", "furniture", "wrapper", "comments", "links", "deep"],
)
def test_extracts_text_from_markup_alone_without_site_tree(html, text):
    assert main_text(Page(html), {}, 0.3) == text


ARTICLES = {
    "card": (
        f"<main><h1>T</h1><p>{STORY}<article><p>{BOILERPLATE}</article></main>",
        f"T {STORY} {BOILERPLATE}",
    ),
    "card beside": (
        f"<div><p>{STORY}</div><article>A card</article>",
        f"{STORY} A card",
    ),
    "siblings": (
        f"<article>{STORY}</article><article>Short</article>",
        f"{STORY} Short",
    ),
    "tie": (
        f"<article>{STORY}</article><article>{STORY[::-1]}</article>",
        f"{STORY} {STORY[::-1]}",
    ),
    "state class": (
        '<div class="page has-sidebar"><p>Short<div class="sidebar">Side</div></div>',
        "Short",
    ),
    "layout class": (
        f'<div class="page sidebar-left"><p>{STORY}<div class="sidebar">{BOILERPLATE}</div></div>',
        STORY,
    ),
    "form": (
        f"<form><nav>Menu</nav><p>{STORY}</p><label>Name</label><form>Search</form></form>",
        STORY,
    ),
    "posts": (
        f'<div class="widget blog">{STORY}</div><div class="widget blog">Short</div>',
        f"{STORY} Short",
    ),
    "comments open": (
        '<article class="comments-open post"><p>Short</article>',
        "Short",
    ),
    "long comments": (
        f'<p>Short<div id="comments"><article class="comment-body">{STORY}</article></div>',
        "Short",
    ),
    "long sidebar": (
        f'<article>Short</article><aside>{STORY}</aside><div class="ad">{BOILERPLATE}</div>',
        "Short",
    ),
    "teaser": (
        f'<div><p>{STORY}</div><div class="sidebar"><article>{BOILERPLATE}</article></div>',
        STORY,
    ),
    "inline class": (
        '<article><p>The <span class="share-price">price</span> rose.</article>',
        "The price rose.",
    ),
    "inline advert": (
        '<article><p>An <b class="ad">ad</b> ran.<p><span class="ad"><b>Buy</b></span>',
        "An ad ran.",
    ),
    "block class": (
        '<article><div class="share-price">A</div><div class="video-ad-slot">x</div>',
        "A",
    ),
    "text class": (
        '<h2 class="header">A</h2><p class="social-impact">B<div id="cookie-law-info">x',
        "A B",
    ),
    "own header": (
        '<div class="site-header">x</div><header class="post-header">A</header><p>B',
        "A B",
    ),
    "anchors": (
        '<article><section id="related-work">A</section><h2 id="social">B</h2><div id="share">x',
        "A B",
    ),
    "button": ("<button><div>Accept all cookies</div></button><p>Short", "Short"),
    "template": (
        "<template><p>Later<template></template><p>More</template><p>Short",
        "Short",
    ),
    "hidden": (
        "<div><span hidden><p>Secret</p></span>Short <span hidden><p>Secret</div>end",
        "Short end",
    ),
    "open label": ("<p><label>Name<p>Short", "Short"),
    "open link": ('<a name="top"><p>Short', "Short"),
    "linked title": (
        f"<div><h1><a href=x>Title</a></h1><p>{STORY}<ul><li><a href=y>Next</a></ul>",
        f"Title {STORY}",
    ),
    "no article": (
        '<nav>Home and about</nav><div class="ad">Buy it now</div><footer>All rights reserved</footer>',
        "",
    ),
}


@pytest.mark.parametrize(("html", "text"), ARTICLES.values(), ids=ARTICLES)
def test_boilerplate_hints_penalise_subtrees_without_dropping_article(html, text):
    assert main_text(Page(html), {}, 0.3) == text


MALFORMED_MARKUP = {
    "empty script": ('<script src="a.js"/><p>Short<script>x</script>', "Short"),
    "empty frame": ("<iframe src='a' /><p>Short", "Short"),
    "frame address": ("<iframe src=//a.example/>No frames</iframe><p>Short", "Short"),
    "empty icon title": ("<svg><title/></svg><p>Short", "Short"),
    "open title": ("<title>Site<body><p>Short", "Short"),
    "many open titles": ("<title>Site" * 50_000 + "<p>Short", "Short"),
    "cut-off script": ('<p>Short<script>write("<p>code', "Short"),
    "open menu": (
        "<header><nav><a href=x>Home</a><article>Short</article><footer>Terms</footer>",
        "Short",
    ),
    "teaser in a menu": ("<nav><article>Teaser</article></nav><p>Short", "Short"),
    "open custom element": ("<cookie-banner><p>Short", "Short"),
}


@pytest.mark.parametrize(
    ("html", "text"), MALFORMED_MARKUP.values(), ids=MALFORMED_MARKUP
)
def test_unclosed_element_does_not_drop_article(html, text):
    assert main_text(Page(html), {}, 0.3) == text


ARTICLE_PARTS = {
    "opinion": (
        '<article class="post comment"><h1>T</h1><p>A<div class="comment">x</div></article>',
        "T A",
    ),
    "opinion section": (
        '<div id="comment"><article><h1>T</h1><p>A</article></div><div id="replies">x',
        "T A",
    ),
    "only comments": (f'<div id="comments"><article>{STORY}</article></div>', ""),
    "titled comments": (
        f'<p>{STORY}<div id="comments"><h1>Comments</h1><p>{OTHER_STORY}',
        STORY,
    ),
    "hidden page": (
        "<div>Loading</div><div hidden><article><p>A<p hidden>x</article><nav>x</nav></div>",
        "A",
    ),
    "hidden dialog": (
        '<h1>T</h1><p>A<div style="display: none"><h1>Sign in</h1></div>',
        "T A",
    ),
    "folded": ('<p>A<div hidden="until-found">B</div>', "A B"),
    "title outside": (
        f'<div><h1>T</h1><p>Lead<div>x</div><div itemprop="articleBody">{STORY}',
        f"T Lead {STORY}",
    ),
    "site title": (f"<h1>Site</h1><article><h2>T</h2><p>{STORY}", f"T {STORY}"),
    "attribution": (
        "<article><blockquote><p>A<footer>B</footer></blockquote><footer>x</footer>",
        "A B",
    ),
    "custom inline": (
        "<div>The <share-price>price</share-price>s rose <x-y>today</x-y>.",
        "The prices rose today.",
    ),
    "generated class": (f'<div class="kAdQz">A</div><p>{STORY}', f"A {STORY}"),
}


@pytest.mark.parametrize(("html", "text"), ARTICLE_PARTS.values(), ids=ARTICLE_PARTS)
def test_extracts_all_article_parts_regardless_of_position(html, text):
    assert main_text(Page(html), {}, 0.3) == text


def test_site_tree_distinguishes_page_title_outside_article_from_site_title():
    for title, expected_prefix in (("Site", ""), ("Title {}", "Title 0 ")):
        htmls = [
            f"<h1>{title.format(seed)}</h1><article>{generate_text(seed, 60)}</article>"
            for seed in range(3)
        ]
        assert main_text(
            Page(htmls[0]), reference_site_tree(htmls), 0.3
        ) == expected_prefix + generate_text(0, 60)


@pytest.mark.parametrize(
    "mark",
    [
        "class=user-comments",
        "class=postComments",
        "id=commentsArea",
        "itemprop=comment",
    ],
)
def test_removes_reader_comments_regardless_of_length(mark):
    assert (
        main_text(Page(f"<div><p>Short</div><div {mark}><p>{STORY}</div>"), {}, 0.3)
        == "Short"
    )


@pytest.mark.parametrize(
    "tag",
    ["div class=cookieBanner", "div class=SideBar", "cookie-banner", "app-header"],
)
def test_detects_boilerplate_from_camel_case_classes_and_custom_tags(tag):
    assert (
        main_text(
            Page(f"<{tag}><p>Not the story</{tag.split()[0]}><p>{STORY}"), {}, 0.3
        )
        == STORY
    )


def test_random_tag_soup_yields_only_page_words_in_order():
    tags = "article main nav header footer h1 p div span a button title script iframe ad-slot blockquote li td".split()
    tag_suffixes = ["", "", "", " hidden", " class=comment", " class=sideBar", "/"]
    rng = random.Random(2)
    for _ in range(2000):
        fragments = [
            rng.choice([f"<{tag}{rng.choice(tag_suffixes)}>", f"</{tag}>"])
            for tag in rng.choices(tags, k=25)
        ]
        html = "".join(f"{fragment} {i} " for i, fragment in enumerate(fragments))
        positions = [int(word) for word in main_text(Page(html), {}, 0.3).split()]
        assert positions == sorted(set(positions))


def test_site_tree_matches_reference_and_determines_extracted_text(spark, spread_out):
    rng, htmls = random.Random(1), []
    for seed in range(90):
        promo = f"<div class=box><p>{generate_text(seed % 2, 15)}</div>" * rng.randint(
            0, 2
        )
        story = f"<p>{generate_text(seed + 10, 80)}" + "<ul><li>x</ul>" * (seed % 3)
        htmls.append(f"<div>{BOILERPLATE}</div><div>{story}</div>{promo}")
    ((_, tree),) = site_style_trees(
        pages(spark, [("//a.example", html) for html in htmls + htmls[:5]])
    ).collect()
    expected = reference_site_tree(htmls)
    assert {node.node: pytest.approx(node[1:], abs=1e-9) for node in tree} == expected

    stories = [generate_text(seed + 10, 80) + " x" * (seed % 3) for seed in range(90)]
    assert (
        extract_site_texts(spark, htmls)
        == [main_text(Page(html), expected, 0.3) for html in htmls]
        == stories
    )
    assert all(BOILERPLATE in main_text(Page(html), {}, 0.3) for html in htmls)


def test_site_tree_overrides_misleading_markup_hint():
    stories = [generate_text(seed, 60) for seed in range(5)]
    htmls = [
        f"<div>{BOILERPLATE}</div><div class=promo>{story}</div><div class=ad>{story[:50]}"
        for story in stories
    ]
    assert [
        main_text(Page(html), reference_site_tree(htmls), 0.3) for html in htmls
    ] == stories
    assert main_text(Page(htmls[0]), {}, 0.3) == BOILERPLATE


def test_site_tree_distinguishes_article_header_from_site_header():
    htmls = [
        f"<header><h1>Site</h1></header><div><header><h1>T{n}</h1></header><p>{generate_text(n, 30)}"
        for n in range(3)
    ]
    assert (
        main_text(Page(htmls[0]), reference_site_tree(htmls), 0.3)
        == f"T0 {generate_text(0, 30)}"
    )


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize("heading", ["<h2>{}</h2>", "<div><h2>{}</h2></div>"])
def test_preserves_headings_shared_by_all_articles(frame, heading):
    recipes = [
        (
            f"Dish {seed}",
            "Ingredients",
            generate_text(seed, 9),
            "Method",
            generate_text(seed + 9, 40),
        )
        for seed in range(5)
    ]
    layout = (
        frame.format(f"<h1>{{}}</h1>{heading}<ul><li>{{}}</ul>{heading}<p>{{}}</p>")
        + f"<div>{BOILERPLATE}</div>"
    )
    htmls = [layout.format(*recipe) for recipe in recipes]
    assert [
        main_text(Page(html), reference_site_tree(htmls), 0.3) for html in htmls
    ] == list(map(" ".join, recipes))


def test_removes_boilerplate_inside_article_and_preserves_deeply_nested_text():
    nested_divs = "<div><hr>" * 30
    htmls = [
        f"<div><p>{generate_text(seed, 50)}<div>{BOILERPLATE}</div>{nested_divs}{generate_text(seed + 9, 20)}"
        for seed in range(4)
    ]
    assert (
        main_text(Page(htmls[0]), reference_site_tree(htmls), 0.3)
        == f"{generate_text(0, 50)} {generate_text(9, 20)}"
    )


def test_near_duplicate_pages_count_as_one_page(spark):
    counters = [
        f"Viewed {100 + fetch} times since it was published, last at 10:0{fetch}"
        for fetch in range(6)
    ]
    htmls = [f"<div><p>{STORY}</div><div>{counter}</div>" for counter in counters]
    assert extract_site_texts(spark, htmls) == [
        f"{STORY} {counter}" for counter in counters
    ]


def test_page_with_little_unique_text_is_not_treated_as_boilerplate():
    htmls = [
        f'<div>{STORY}</div><div>Viewed {n} times</div><div class="ad">{generate_text(n, 12)}</div>'
        for n in range(3)
    ]
    assert (
        main_text(Page(htmls[0]), reference_site_tree(htmls), 0.3)
        == f"{STORY} Viewed 0 times"
    )


def test_job_reads_very_long_page_without_truncation_and_counts_code_points(
    spark, tmp_path
):
    paragraphs = [f"\U0001f9ec {i} {OTHER_STORY[:200]}." for i in range(20_000)]
    rows = [
        ("https://a.example", f"<nav>Menu</nav><article><p>{'<p>'.join(paragraphs)}"),
        (None, None),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    long_row, empty_row = (
        tuple(row.values())
        for row in collect_sorted(
            queries.page_main_texts(spark, str(tmp_path)), "page_id"
        )
    )
    assert long_row == (
        0,
        "https://a.example",
        " ".join(paragraphs),
        len(" ".join(paragraphs)),
    )
    assert empty_row == (1, None, "", 0)


def test_site_tree_removes_boilerplate_without_markup_hints(spark, spread_out):
    rows = [
        (f"https://Shop.example:80/{seed}", make_non_semantic_page(seed))
        for seed in range(12)
    ]
    rows += [
        ("https://other.example/", make_non_semantic_page(50)),
        (None, "<p>no host"),
        ("https://shop.example/x", None),
    ]
    *site_texts, single_page_text, no_host_text, empty_text = [
        row["text"]
        for row in collect_sorted(extract_main_text(pages(spark, rows)), "page_id")
    ]
    assert site_texts == [
        f"Title {seed} {generate_text(seed, 30)} {generate_text(seed + 100, 20)}"
        for seed in range(12)
    ]
    assert single_page_text.startswith("Home Everything") and (
        no_host_text,
        empty_text,
    ) == ("no host", "")


@pytest.mark.parametrize("min_hot_rows", [1000, 1], ids=["plain", "salted"])
def test_removes_template_used_by_small_fraction_of_site(
    spark, spread_out, settings, monkeypatch, min_hot_rows
):
    settings({"spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr(
        site_style, "lookup", partial(lookup, min_hot_rows=min_hot_rows)
    )
    # Eleven site sections use different wrappers, so each wrapper appears on fewer than 10% of the pages.
    htmls = [
        f'<div class="{"abcdefghijk"[seed % 11]}">{make_non_semantic_page(seed)}</div>'
        for seed in range(44)
    ]
    seeds = [*range(44), *[0] * 3]
    pages_df = pages(
        spark, [(f"https://shop.example/{seed}", htmls[seed]) for seed in seeds]
    )
    texts = [
        row["text"] for row in collect_sorted(extract_main_text(pages_df), "page_id")
    ]
    assert texts == [
        f"Title {seed} {generate_text(seed, 30)} {generate_text(seed + 100, 20)}"
        for seed in seeds
    ]


def test_rare_blocks_in_duplicate_pages_are_not_treated_as_boilerplate(spark):
    htmls = [f"<p>{generate_text(seed, 30)}" for seed in range(9)] + [
        f"<p>{generate_text(9, 30)}<blockquote>A quote"
    ] * 3
    result = collect_sorted(
        extract_main_text(pages(spark, [("http://a.example", html) for html in htmls])),
        "page_id",
    )
    assert [row["text"] for row in result[9:]] == [
        f"{generate_text(9, 30)} A quote"
    ] * 3


def test_importance_scores_are_entropies_across_pages(spark):
    rows = [
        (
            "http://a.example",
            f"<div>same</div><div>{'xy'[seed % 2]}</div><div>{seed}</div>",
        )
        for seed in range(4)
    ]
    ((_, tree),) = site_style_trees(pages(spark, rows)).collect()
    assert sorted(node.content for node in tree if node.node) == pytest.approx(
        [0, 0.5, 1]
    )
    assert [node.presentation for node in tree] == pytest.approx([0] * 4)


def test_preserves_text_when_all_site_pages_are_identical(spark):
    rows = [
        (
            "http://a.example",
            "<nav>menu</nav><article><h1>Title</h1><p>Body text</article>",
        )
    ] * 6
    assert {row.text for row in extract_main_text(pages(spark, rows)).collect()} == {
        "Title Body text"
    }
