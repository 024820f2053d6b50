"""Test article extraction on synthetic sites, with and without semantic markup."""

import math
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from claimweave.llm.dom import Page
from claimweave.llm.style_tree import extract_main_text, site_style_trees
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_words

PAGES_SCHEMA = "url STRING, html STRING, expected STRING"

# This markup has no semantic hints, so boilerplate can only be detected by comparing pages.
OPAQUE_TEMPLATE = """<div class=a1><h1>The Daily Example</h1></div><div class=b><div class=c><h1>{title}</h1>
<div class=d>{slogan}</div><div class=e>{body}</div><div class=f><p>{terms}</p><div>{teaser}</div></div></div>
<div class=g><p>{teaser}</p></div></div>"""

# The text varies from page to page, so boilerplate can only be detected from the markup.
SEMANTIC_TEMPLATE = """<!DOCTYPE html><head><title>{title}</title><script>var p = "</p><p>{teaser}";</script></head><form>
<div class="has-sidebar"><header>{teaser}</header><nav><a href=/>{teaser}</a></nav><article><header><h1>{title}</h1>
</header><div class="adBox">{teaser}</div>{body}<ul><li><a href="/next">{teaser}</a></ul><button>Like</button>
<section id=comments><article><p>{comment}</article></section></article><aside>{teaser}</aside></div></form>"""

TABLE_TEMPLATE = """<table><tr><td><a href=a>{teaser}</a><td><h1>{title}</h1>{body}<tr><td>{terms}</table>"""

# (template, expected text) for sites where article content resembles boilerplate, or vice versa.
EDGE_CASE_SITES = {
    "recipes": (
        "<article><h1>{title}</h1><h2>Ingredients</h2><ul><li>Salt</ul><h2>Method</h2>{body}</article><div>{terms}",
        "{title}\nIngredients\nSalt\nMethod\n{story}",
    ),
    "anchors": (
        '<article><h1>{title}</h1><h2><a href="#s">{teaser}</a></h2>{body}',
        "{title}\n{teaser}\n{story}",
    ),
    "topics": (
        '<article><h1>{title}</h1>{body}<section id="social-history"><p>{teaser}</section></article>',
        "{title}\n{story}\n{teaser}",
    ),
    "markets": (
        '<article><h1>{title}</h1>{body}<p>Up <span class="share-price">{teaser}</span> now</article>',
        "{title}\n{story}\nUp {teaser} now",
    ),
    "talk": (
        '<div class=x><h1>{title}</h1>{body}</div><div class="kommentare"><p>{comment}</div>',
        "{title}\n{story}",
    ),
    "talk-beside": (
        '<main><h1>{title}</h1><div class=x>{body}</div><div class="kommentare"><p>{teaser}</div></main>',
        "{title}\n{story}",
    ),
    "talk-inside": (
        '<article><h1>{title}</h1>{body}<div class="kommentare"><p>{teaser}</div>',
        "{title}\n{story}",
    ),
    "talk-untitled": (
        '<div class=x>{body}</div><div class="kommentare"><p>{teaser}</div>',
        "{story}",
    ),
    "shuffled-menu": (
        "<div class=x><h1>{title}</h1><div class=y>{menu}</div>{body}</div>",
        "{title}\n{story}",
    ),
    "chapters": (
        "<div class=x><div class=y><p>{teaser}</div><div class=z>{slogan}</div><div class=y>{body}</div></div>",
        "{teaser}\n{story}",
    ),
    "one-block": (
        "<div class=x><p>{epic}</div><div class=y><p>{comment}<p>{comment}!<p>{comment}?</div>",
        "{epic}",
    ),
}

EDGE_CASE_PAGES = [
    (
        "http://tied.example/",
        "<div class=x><p>first</div><div class=y><p>other</div>",
        "first",
    ),
    (
        "http://coded.example/",
        "<p>A &amp; B&nbsp;&lt;p&gt;\n &#x1F600;",
        "A & B <p> 😀",
    ),
    ("http://sloppy.example/", "<p><b>bo</b>ld<br>on<p>1 < 2</i>", "bold on\n1 < 2"),
    ("http://void.example/1", None, ""),
    ("http://void.example/2", "", ""),
    (
        "http://void.example/3",
        "<nav>Home</nav><div>Buy now</div><article><h1></h1></article>",
        "",
    ),
    (
        "http://main.example/",
        "<header>Site</header><main><header><h1>Title</h1></header><p>Text",
        "Title\nText",
    ),
    (
        "http://untitled.example/",
        "<div>Buy</div><main><p>A story<div>ends</div></main>Bye",
        "A story\nends",
    ),
    (
        "http://blog.example/",
        "<div class='post has-comments tag-social'><p>Story</div><p class=comment>Hm",
        "Story",
    ),
    (None, "<p>No address</p>", "No address"),
    ("", "<p>No address</p><p>either</p>", "No address\neither"),
    ("http://deep.example/", "<div>" * 5_000 + "deep down", "deep down"),
    ("http://long.example/", "<p>word " * 100_000, "\n".join(["word"] * 100_000)),
    *(
        (
            f"http://mirror.example/{n}",
            f"<!--{n}--><h1>Same</h1><p>always",
            "Same\nalways",
        )
        for n in range(20)
    ),
]


def site(host, template, num_pages, expected_template="{title}\n{story}"):
    rng = random.Random(host)

    def make_text(num_words):
        return " ".join(generate_words(rng, num_words))

    boilerplate = {"slogan": make_text(12), "terms": make_text(60)}
    for i in range(num_pages):
        title, paragraphs = make_text(5), [
            make_text(rng.randrange(30, 80)) for _ in range(rng.randrange(1, 6))
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        fields = {
            "title": title,
            "body": body,
            "story": "\n".join(paragraphs),
        } | boilerplate
        fields |= {
            "teaser": make_text(6),
            "comment": make_text(500),
            "epic": make_text(4_000),
        }
        fields["menu"] = " ".join(rng.sample(boilerplate["slogan"].split(), 8))
        yield f"https://{host}/{i}?from=http://other.example", template.format(
            **fields
        ), expected_template.format(**fields)


def build_all_pages():
    opaque_pages = list(site("opaque.example", OPAQUE_TEMPLATE, 12))
    other_pages = [
        *site("declared.example", SEMANTIC_TEMPLATE, 6),
        *site("single.example", SEMANTIC_TEMPLATE, 1),
    ]
    other_pages += site("old.example", TABLE_TEMPLATE, 3)
    for name, (template, expected) in EDGE_CASE_SITES.items():
        other_pages += site(f"{name}.example", template, 30, expected)
    return [*opaque_pages, *[opaque_pages[0]] * 30, *other_pages, *EDGE_CASE_PAGES]


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_extracts_article_from_every_page(request, spark, limits):
    request.getfixturevalue(limits)
    conflicting_cols = (
        lit("mine").alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "text", "page", "kept")
    )
    rows = extract_main_text(
        spark.createDataFrame(build_all_pages(), PAGES_SCHEMA).select(
            "*", *conflicting_cols
        )
    ).collect()
    assert len(rows) == len(build_all_pages())
    assert [(row.url, row.text[:300]) for row in rows if row.text != row.expected] == []
    assert all(
        (row.n_chars, row.page, row.kept) == (len(row.text), "mine", "mine")
        for row in rows
    )


def test_extracts_short_article_from_typical_content_node(spark):
    rng = random.Random(5)
    pages = []
    for i, article_length in enumerate([3, 300, 200, 250]):
        title, article, reply = (
            " ".join(generate_words(rng, count)) for count in (4, article_length, 60)
        )
        html = f"<div class=x><h1>{title}</h1><p>{article}</div><div class=y><p>{reply}</div>"
        pages.append((f"http://talk.example/{i}", html, f"{title}\n{article}"))
    rows = extract_main_text(spark.createDataFrame(pages, PAGES_SCHEMA)).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def build_reference_tree(html_pages):
    """Yield each merged node's page count, presentation importance and content importance, in pure Python."""
    layouts, blocks, words = (defaultdict(Counter) for _ in range(3))
    for page in map(Page, html_pages):
        paths = []
        for node in page.nodes:
            paths.append(
                (paths[node.parent] if paths else None, node.label, node.ordinal)
            )
        node_texts = [
            [block.text for block in page.blocks if block.node == i]
            for i in range(len(paths))
        ]
        for i, path in enumerate(paths):
            children = [
                (node.label, len(texts))
                for node, texts in zip(page.nodes, node_texts)
                if node.parent == i
            ]
            layouts[path][tuple(children)] += 1
            blocks[path].update(set(node_texts[i]))
            words[path].update(set(" ".join(node_texts[i]).lower().split()))
    for path, layout_counts in layouts.items():
        num_pages = layout_counts.total()
        weighted_counts = [(n, len(text)) for text, n in blocks[path].items()], [
            (n, n) for n in words[path].values()
        ]
        entropies = [
            sum(w * math.log(n, num_pages + 1) for n, w in pairs)
            / (sum(w for _, w in pairs) or 1)
            for pairs in weighted_counts
        ]
        presentation = -sum(
            n / num_pages * math.log(n / num_pages, num_pages + 1)
            for n in layout_counts.values()
        )
        yield num_pages, presentation, math.sqrt(
            (1 - entropies[0]) * (1 - entropies[1])
        )


def test_importances_match_reference_tree(spark):
    pages = [
        *site("Site.example:80", OPAQUE_TEMPLATE, 7),
        *site("site.example", EDGE_CASE_SITES["shuffled-menu"][0], 9),
    ]
    nodes = site_style_trees(
        spark.createDataFrame(pages + pages[:3], PAGES_SCHEMA)
    ).collect()
    assert {node.site for node in nodes} == {"site.example"}
    expected = list(build_reference_tree(html for _, html, _ in pages))
    for i, name in enumerate(("pages", "presentation", "content")):
        assert sorted(node[name] for node in nodes) == pytest.approx(
            sorted(row[i] for row in expected), abs=1e-6
        )


def test_trees_from_previous_crawl_apply_to_new_page(spark):
    *previous_pages, new_page = site("opaque.example", OPAQUE_TEMPLATE, 13)
    trees = site_style_trees(spark.createDataFrame(previous_pages, PAGES_SCHEMA))
    rows = extract_main_text(
        spark.createDataFrame([new_page, EDGE_CASE_PAGES[1]], PAGES_SCHEMA), trees=trees
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P title='a > b'>one<DIV>two</div>three", ["one", "two", "three"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></ul>d", ["a", "b", "c", "d"]),
        (
            "a<!-- <p>b -->c<style>p{}</style>d<span hidden>e<span>f</span>g</span>h",
            ["acdh"],
        ),
        ("kept<script>never closed <p>gone", ["kept"]),
        ("kept<a href='never closed", ["kept"]),
    ],
)
def test_parses_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<p a='", "<script>", "</div>", "<", "<a b= "]
)
def test_parses_adversarial_html_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start_time < 5
