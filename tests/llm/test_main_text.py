"""Tests for HTML parsing, node selection and main text extraction, including unseen layouts."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starforge.llm.dom import parse_pages
from starforge.llm.layouts import generate_example_pages
from starforge.llm.main_text import (
    select_content_nodes,
    default_model,
    extract_main_text,
    extract_main_text_batch,
)
from tests.llm.corpus import prose
from tests.support.compare import assert_rows, create_local_df

# Synthetic sites. {title} and {a} to {d} are the article; all other text is boilerplate.
SITE_TEMPLATES = {
    "semantic": """<!DOCTYPE html><head><title>{title}</title><script>x="</p>"</script></head>
        <header><h1><a href=/>Daily</a></h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header><p>{a}<p>{b}</p><aside><p>{x}</p></aside><h2>{c}</h2>
        <ul><li>{d}</ul></article><section id=comments><h2>2 comments</h2><article><p>{y}</article>
        <article><p>{z}</article></section></main><footer>&copy; {x}</footer>""",
    "named": """<body class="post has-sidebar"><div class=cookie-bar>{x}<button>OK</button></div>
        <div id=topNav>{menu}</div><div class=wrap><div class=entry-content><h1>{title}</h1>
        <p>{a}</p><div class="ad-slot">{x}</div><p>{b}</p><h3>{c}</h3><blockquote>{d}</blockquote>
        <div class=comments><div class=comment><b>Kim</b><p>{y}</p></div></div></div>
        <div class=sidebar><h3>About</h3><p>{z}</p></div></div><div id=footer>{x}</div>""",
    "nameless": """<div class=a1>{menu}</div><div class=b2><div class=c3><h1>{title}</h1><p>{a}</p>
        <p>{b}</p><h2>{c}</h2><p>{d}</p></div><div class=d4><div><a>Kim</a><p>{y}</p></div>
        <div><a>Lee</a><p>{z}</p></div></div></div><div class=e5>{x}</div>""",
    "table": """<form><table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1><p>{a}<p>{b}
        <h2>{c}</h2><p>{d}<tr><td colspan=2>{x}</table></form>""",
}
HTML_TAGS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<b>",
    "</b>",
    "<li>",
    "<td>",
    "<svg>",
    "</svg>",
    "<a>",
]
HTML_TAGS += [
    "<!--",
    "-->",
    "<![",
    "<p hidden>",
    "<script>",
    "&#",
    "&amp",
    "text",
    "<",
    ">",
    "9" * 9,
]


def extract_text_blocks(html):
    return [text for text in parse_pages([html]).texts if text]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p><b>a\n b<br>c<p>d<i>e</i></b>&nbsp;&lt;&#x1F600;</p>f",
            ["a b c", "de <😀", "f"],
        ),
        (
            "<div>a<div hidden><p>no</div>b<hr>c<style>p{}</style><!-- no --></div>",
            ["ab", "c"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></span></table><select><option>no",
            ["a", "b", "c"],
        ),
        ("<p>&#" + "1" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
        (
            "<A TITLE='>'>1 < 2</A><svg/>!<SCRIPT>a<p>b</SCRIPT >?"
            + "<a b=' " * 99_999,
            ["1 < 2!?"],
        ),
    ],
    ids=["unclosed", "unshown", "stray ends", "long numbers", "unfinished"],
)
def test_extracts_text_blocks_from_malformed_html(html, expected):
    assert extract_text_blocks(html) == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(HTML_TAGS)).map("".join), min_size=1, max_size=3)
)
def test_batch_extraction_matches_single_page_extraction(htmls):
    model = default_model()
    assert extract_main_text_batch(htmls, model) == [
        extract_main_text_batch([html], model)[0] for html in htmls
    ]


@pytest.mark.parametrize("seed", range(5))
def test_selects_highest_scoring_rooted_subtree(seed):
    rng = random.Random(seed)
    parents = [0, *(rng.randrange(node) for node in range(1, 10))]
    log_odds = [rng.gauss(0.3, 1) for _ in parents]
    masks = itertools.product([False, True], repeat=10)
    valid_masks = (
        m for m in masks if all(m[parent] for parent in itertools.compress(parents, m))
    )
    best_mask = max(
        valid_masks, key=lambda mask: sum(itertools.compress(log_odds, mask))
    )
    assert select_content_nodes(parents, log_odds) == list(best_mask)


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_article_from_site_template(site):
    word_counts = {
        "title": 6,
        "a": 60,
        "b": 35,
        "c": 4,
        "d": 20,
        "x": 12,
        "y": 90,
        "z": 40,
    }
    menu = "<ul>" + "<li><a href=/n>News</a></li>" * 5 + "</ul>"
    for seed in range(10):
        texts = {
            name: prose(seed + n, n).replace("\n", " ")
            for name, n in word_counts.items()
        }
        (actual,) = extract_main_text_batch(
            [SITE_TEMPLATES[site].format(menu=menu, **texts)], default_model()
        )
        assert actual.split("\n\n") == list(texts.values())[:5]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<article><p>a</p><p>b</p></article><footer>{0}{0}{0}</footer>", ["a", "b"]),
        (
            "<article><h1>T</h1><p><a>link</a></p><p>{0}</p></article>",
            ["T", "link", "{0}"],
        ),
        (
            "<article><header><h1>T</h1></header><p>{0}<footer>tags</footer>",
            ["T", "{0}"],
        ),
        (
            "<main><p>{0}</p><div class=ad>{0}{0}</div><form><p>{0}<input></form></main>",
            ["{0}"],
        ),
        ("<nav><a>Home</a></nav><aside>{0}</aside>", []),
    ],
)
def test_markup_outweighs_length_on_small_pages(html, expected):
    text = prose(1, 25).replace("\n", " ")
    assert extract_main_text_batch([html.format(text)], default_model()) == [
        "\n\n".join(expected).format(text)
    ]


def test_precision_and_recall_on_held_out_layouts():
    htmls, expected = zip(*generate_example_pages(300, seed=1))
    actual = extract_main_text_batch(list(htmls), default_model())
    matched_chars = sum(
        len("\n\n".join(set(a.split("\n\n")) & set(b.split("\n\n"))))
        for a, b in zip(actual, expected)
    )
    assert (
        matched_chars / sum(map(len, actual)) > 0.96
        and matched_chars / sum(map(len, expected)) > 0.96
    )


def test_handles_edge_case_pages(spark):
    text = prose(1, 40).replace("\n", " ")
    long_html = "<article><h1>Title</h1>" + f"<p>{text}</p>" * 5000
    nested_html = "<div>" * 20_000 + f"<p>{text}"
    pages = [
        (1, None, ""),
        (None, "", ""),
        (2, nested_html, text),
        (2, nested_html, text),
        (3, text, text),
    ]
    pages.append((4, long_html, "\n\n".join(["Title", *[text] * 5000])))
    pages_df = create_local_df(spark, "page_id bigint, html string, text string", pages)
    assert_rows(extract_main_text(pages_df.withColumn("text", lit("x"))), pages)
    assert extract_main_text(pages_df.limit(0)).collect() == []
