"""Test main text extraction on synthetic page layouts, and the min cut against brute force."""

import html
import random
import re
from itertools import combinations

import pytest

from feetrace.llm import extraction, queries
from feetrace.llm.extraction import BlockClassifier, extract_content_blocks
from feetrace.llm.html_blocks import parse_blocks
from feetrace.llm.min_cut import min_cut_source_side
from feetrace.llm.page_layout import assign_regions
from tests.compare import to_multiset
from tests.llm.corpus import generate_text

FIRST, SECOND, CHATTER = (
    generate_text(seed, word_count) + "."
    for seed, word_count in [(1, 50), (2, 70), (3, 60)]
)
ARTICLE = ["Headline", FIRST, "Yes", SECOND]
BODY = f"<p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/a'>Home and garden</a>" * 5 + "</ul>"
LAYOUTS = {
    "declared": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div role=dialog>{CHATTER}</div>
        <main><article><header><h1>Headline</h1><div>By someone</div></header>{BODY}
        <footer>Filed under things</footer></article><section id=comments><article><p>{CHATTER * 9}
        </article></section></main><aside><p>{CHATTER}</aside><form><p>{CHATTER}<input></form>""",
    "named": f"""<body class=sidebar-left><div class=cookieBar>{CHATTER}</div>
        <div id=header>Site</div>
        <div class="wrap has-sidebar"><div class=post><h1>Headline</h1>{BODY}</div>
        <div class=sidebar><p>{CHATTER}</div></div>
        <div class=comment-list><p>{CHATTER * 9}</div>""",
    "unnamed": f"""<div class=x1>{MENU}</div><div class=x2><div class=x3><h1>Headline</h1><div>{
        FIRST
    }
        </div><div>Yes</div><div>{SECOND}</div></div>
        <div class=x4><div><b>Reader</b><p>{CHATTER}</div>
        </div></div><div class=x5>All rights reserved.</div>""",
    "interrupted": f"""<article><h1>Headline</h1><p>{FIRST}</p><div class=ad-slot>{CHATTER}</div>
        <p>Yes<aside>{CHATTER}</aside><p>{SECOND}<button>Share</button></p>{MENU}
        <p hidden>{CHATTER}<script>var a = "</p>"</script></article>""",
    "table in a form": f"""<form><table><tr><td>{MENU}<td><h1>Headline</h1>{BODY}
        <tr><td><a href=/>Contact</a> | <a href=/>Imprint</a></table></form>""",
    "in two boxes": f"""<div class=x1><h1>Headline</h1><p>{FIRST}<p>Yes</div>
        <div class=x2>{MENU}</div><div class=x1><p>{SECOND}</div>""",
    "comments within": f"""<article><h1>Headline</h1>{BODY}<article><p>{CHATTER}</article>
        <div><h3>12 Comments</h3><p>{CHATTER}</div></article>""",
    "bare": f"<title>Site</title><h1>Headline</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == ARTICLE


def test_neighbour_smoothing_retains_block_rejected_by_classifier():
    blocks, containers = parse_blocks(LAYOUTS["unnamed"])
    odds = {
        block.text: BlockClassifier().odds(block, region)
        for block, region in zip(blocks, assign_regions(blocks, containers))
    }
    assert odds["Yes"] < 0 and "Yes" in extract_content_blocks(LAYOUTS["unnamed"])


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(0)
    for _ in range(300):
        node_weights = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]

        def cost(source_side):
            cut_cost = sum(
                capacity
                for u, v, capacity in edges
                if (u in source_side) != (v in source_side)
            )
            return cut_cost - sum(node_weights[node] for node in source_side)

        labellings = (
            source_side
            for size in range(8)
            for source_side in combinations(range(7), size)
        )
        assert min_cut_source_side(node_weights, edges) == set(
            min(labellings, key=cost)
        )


def test_edge_case_pages(spark, corpus):
    paragraphs = [generate_text(n, 12) + "." for n in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{CHATTER}</footer>": "",
        "<article><p> a&amp;b &lt;p&gt;\n\t&#x1F642;&nbsp;c<b>d</b><br>e<!-- f --></i><p>g": (
            "a&b <p> 🙂 cd e\n\ng"
        ),
        f"<article><![odd]><p>a&#{'9' * 5000};": "a�",
        "<div>" * 5000 + FIRST: FIRST,
        "<article><p>" + "<p><b>".join(paragraphs): "\n\n".join(paragraphs),
    }
    pages = [
        (page_id, url, page)
        for page in cases
        for page_id, url in [(1, "u"), (1, "u"), (None, None)]
    ]
    actual = queries.main_texts(spark, corpus(pages=pages)).collect()
    assert to_multiset(actual) == to_multiset(
        (*page[:2], cases[page[2]], len(cases[page[2]])) for page in pages
    )


def test_extracts_exact_article_from_every_sample_page(spark, samples):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    data_dir = str(samples / "sf0.1")
    expected = {
        row.page_id: extract_article(row.html)
        for row in queries.read_table(spark, data_dir, "pages").collect()
    }
    assert (
        dict(queries.main_texts(spark, data_dir).select("page_id", "text").collect())
        == expected
    )


def test_block_classifier_trains_on_bounded_sample(frame):
    pages_df = frame(
        "pages",
        [(n, None, f"<nav>Menu</nav><article>{FIRST}</article>") for n in range(90)],
    )
    assert extraction.train_block_classifier(pages_df, sample_pages=20).counts == {
        (0, 0, 0, 0): 20,
        (6, 0, 1, 1): 20,
    }


def test_no_pages(spark, corpus):
    assert queries.main_texts(spark, corpus()).collect() == []
