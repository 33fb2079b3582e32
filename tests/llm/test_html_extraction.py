"""Tests for main text extraction across page layouts, using synthetic HTML."""

from __future__ import annotations

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm import queries
from tablewarden.llm.html_blocks import parse_blocks
from tablewarden.llm.html_extraction import (
    THRESHOLD,
    extract_text,
    extract_main_text,
    score_paths,
)
from tests.llm.corpus import (
    assert_no_shuffle,
    collect_sorted_by_id,
    prose,
    read_rows,
    create_df,
    with_conflicting_columns,
)

MALFORMED_HTML = "<p> </p> <b> </b> <li> <td> </div> <div> <h1> </h2> <a> <svg> </svg> <![x <! &# < > <br/>"
FIRST_PARAGRAPH = "The river rose all night, and by morning the fields, the road and the mill were gone."
SECOND_PARAGRAPH = "Nobody was hurt. The miller, who had seen it before, moved the flour upstairs in time."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Sand<li>Bags</ul><p>End."
EXPECTED = "\n".join(
    ["Flood", FIRST_PARAGRAPH, "After", SECOND_PARAGRAPH, "Sand", "Bags", "End."]
)
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>All the news, every day</a></li></ul>"
COMMENT_HTML = (
    "<p>I was there, and I must say, it was much worse than this. Really, much worse.</p>"
    * 6
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Daily.</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>Ours.",
        f"<div class=a>{LINKS}</div><div class=b>{ARTICLE_HTML}</div><div class=c>Made in 2020.</div>",
        f"<div class=x><div class=y>{ARTICLE_HTML}</div><div class=z><p>Weather: dry.</p></div></div>",
        f"<main>{ARTICLE_HTML}<section id='userComments'><article>{COMMENT_HTML}</article></section></main>",
        f"<div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class='sidebar'>{COMMENT_HTML}</div></div>",
        f"<article>{ARTICLE_HTML}<div class='ad-2'>Buy now.</div><form><p>Your name, please.</form>",
        f"<div><p>We store data. Agree, or leave.</p></div><article>{ARTICLE_HTML}</article>",
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>Made in 2020, by us.</p></div>",
        f"<div class=c1>{ARTICLE_HTML}</div><div class=c2>{f'<div class=c3><p>{FIRST_PARAGRAPH}</div>' * 9}</div>",
        f"<div><h1>Flood</h1><div class=k>{ARTICLE_HTML.partition('</h1>')[2]}</div></div><p>Made by us.",
        f"<div>{''.join(f'<div>{line}</div>' for line in EXPECTED.splitlines())}</div><div>Us.",
        f"<table><tr><td>Dry today.<td>{'<br>'.join(EXPECTED.splitlines())}<tr><td>By us.</table>",
        f"<form><div class=a>{LINKS}</div><div class=b>{ARTICLE_HTML}<div class=q>Buy now!</div></div>",
        f"<table><tr><td class=l>{LINKS}<td class=r>{ARTICLE_HTML}</table>",
        f"<title>Tab</title><script>a='</p><p>x'</script><style>p{{}}</style><!-- <p>y -->{ARTICLE_HTML}",
        f"<article>{ARTICLE_HTML}<p hidden>No.</p><div style='display: none'>No.</div></article>",
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar><p>Dry.",
        f"<div class='page sidebar-left'><div>{ARTICLE_HTML}</div><div class=sidebar><p>Dry.</div></div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div class=comments><p>Well put.",
        f"<main class=sidebar-right>{ARTICLE_HTML}</main><div class=sidebar>{COMMENT_HTML}</div>",
        f"<div class=masthead><h1>Daily</h1><p>News, since 1901.</div><div>{ARTICLE_HTML}</div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page, THRESHOLD) == EXPECTED


ARTICLE_PARTS = [
    "<p>{}</p>",
    "<h2><a href='#x'>{}</a></h2>",
    "<h2 id='related-work'>{}</h2>",
    "<section id='social-history'><h2>{}</h2><p>{}</p></section>",
    "<section id='results'><p>{}</p></section>",
    "<div class='highlight'><div class='code'><pre>{}</pre></div></div>",
    "<div class='table-wrap'><table><tr><th>{}<tr><td>{}<td><a href=x>{}</a></table></div>",
    "<div class='lead'>{}</div>",
    "<a name=top><p>{}</p>",
    "<ol><li><p>{}</p><li><p>{}</p></ol>",
    "<figure><img src=x><figcaption>{}</figcaption></figure>",
]
BOILERPLATE = [
    "",
    LINKS,
    f"<nav>{LINKS}</nav>",
    f"<aside>{COMMENT_HTML}</aside>",
    f"<ol class='commentlist'><li>{COMMENT_HTML}<li>{COMMENT_HTML}</ol>",
    f"<section id='comments'><h2>Comments</h2>{COMMENT_HTML}</section>",
    f"<div id='related-posts'><h3>Related posts</h3>{LINKS}</div>",
    "<div class='cookiebar'>We store data. Agree, or leave.</div>",
]
PAGE_TEMPLATES = [
    "<article>{}</article>",
    "<div id=page><main><article class=post><div class=body>{}</div></article></main></div>",
    "<div class=w1><div class=w2>{}</div></div>",
]


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
def test_preserves_all_article_blocks_in_generated_layouts(frame):
    rng = random.Random(1)
    for _ in range(200):
        title = rng.choice(["<h1>{}</h1>", "<h1><a href='/'>{}</a></h1>"])
        parts = [title, *rng.choices(ARTICLE_PARTS, k=rng.randrange(8)), "<p>{}</p>"]
        body = "".join(parts)
        sizes = [rng.choice([1, 3, 12]) for _ in range(body.count("{}") - 1)]
        texts = [" ".join(prose(rng, size).split()) for size in [*sizes, 80]]
        before, inside, after = rng.choices(BOILERPLATE, k=3)
        page = before + frame.format(body.format(*texts) + inside) + after
        assert extract_main_text(page, THRESHOLD).split("\n") == texts, page


@pytest.mark.parametrize(
    "page",
    [
        "<main><h1>Flood</h1><div class=lead>Wet.</div><div class=k>{}</div><div class=z>Us.</div>",
        "<h1>Flood</h1><section id=summary><p>Wet.</section><section id=story>{}</section>",
    ],
)
def test_preserves_short_block_between_title_and_body(page):
    actual = extract_main_text(
        page.format(f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"), THRESHOLD
    )
    assert actual.split("\n") == ["Flood", "Wet.", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_path_scores_match_brute_force():
    rng = random.Random(2)
    body = "".join(rng.choices(ARTICLE_PARTS, k=20))
    paths, blocks = parse_blocks(
        body.format(*[prose(rng, n + 1) for n in range(body.count("{}"))])
    )
    weights = {block.path: rng.random() for block in blocks if block.unlinked}
    decay_factors = {path: (rng.random(), rng.random()) for path in paths[1:]}

    def get_ancestors(path) -> set:
        return {path} | get_ancestors(path.parent) if path else set()

    def compute_metrics(path) -> list[float]:
        texts = [block.unlinked for block in blocks if block.path is path]
        totals = len("".join(texts)), 1 + "".join(texts).count(".")
        counts = path.parent.elements, len(texts) + 1
        return [weights[path] * total / count for total in totals for count in counts]

    def smooth_metric(target, metric_index: int) -> float:
        propagated_scores = [
            compute_metrics(source)[metric_index]
            * math.prod(
                decay_factors[step][0]
                for step in get_ancestors(source) - get_ancestors(target)
            )
            * math.prod(
                decay_factors[step][1]
                for step in get_ancestors(target) - get_ancestors(source)
            )
            for source in weights
        ]
        return max(propagated_scores) / max(
            compute_metrics(source)[metric_index] for source in weights
        )

    expected = {
        b.path: math.prod(smooth_metric(b.path, n) for n in range(4)) ** 0.25
        for b in blocks
    }
    steps = [(path, *factors) for path, factors in decay_factors.items()]
    assert score_paths(blocks, weights, steps) == pytest.approx(expected)


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> A&amp;B &#x41;&#66;\n\t&lt;i&gt; <b>bo</b>ld&nbsp;<a href=x>link</a>. <p><p>C"
    assert extract_main_text(page, THRESHOLD) == "A&B AB <i> bold link.\nC"


def test_prefers_short_article_over_long_boilerplate():
    page = f"<aside>{COMMENT_HTML}</aside><article><header><h1>Hi</h1></header><p>Ok</p></article>"
    assert extract_main_text(page, THRESHOLD) == "Hi\nOk"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*MALFORMED_HTML.split(), "text", "<script>"])))
def test_handles_malformed_html(parts):
    assert all(
        line == line.strip()
        for line in extract_main_text("".join(parts), THRESHOLD).split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 5000 + f"<p><b>{FIRST_PARAGRAPH}<br>" * 20_000
    pages = [None, "", f"<nav>{LINKS}</nav>", "just 🏠 text", "just 🏠 text", long_page]
    df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", enumerate(pages)), "text"
    )
    result_df = extract_text(df)
    texts = [
        "",
        "",
        "",
        "just 🏠 text",
        "just 🏠 text",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(result_df)] == [
        (t, len(t)) for t in texts
    ]
    assert extract_text(df.limit(0)).isEmpty()
    assert_no_shuffle(result_df)


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split(r"</?(?:p|h1|br)>", inner_html)
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(sample_dir, "pages")
    }
    actual = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
