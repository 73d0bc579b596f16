"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.llm.html_trees import parse_page
from quotemill.llm.wrappers import (
    CollapsedTree,
    Wrapper,
    extract_main_text,
    extract_cohort_texts,
    simple_tree_matching,
)
from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

SEMANTIC_TEMPLATE = """<!DOCTYPE html><head><title>{title}</title><script>let p = "</p>"</script></head>
<body class="has-sidebar"><header><h1><a href=/>Site</a></h1></header><nav>{menu}</nav>
<div class="cookieNotice">{noise}</div><main><article class="post tag-social"><header>
<h1>{title}</h1></header>{body}<div class="ad">{noise}</div><form><label>{noise}</label></form>
<footer>{noise}</footer></article><section id="comments">{comments}</section></main>
<aside>{noise}</aside><footer>{noise}</footer>"""
NON_SEMANTIC_TEMPLATE = """<div class="x1f">{menu}</div><div class="qa">We value your privacy.</div>
<div class="qb"><h1>{title}</h1><div class="qc" id="post-{n}">{body}<div class="qd">Tell a friend!
</div><div class="qe"><a href=/{n}>{noise}</a></div></div><div class="qf">{comments}</div></div>
<div class="qg"><p>{noise}</p></div>"""
BARE = """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<p>All rights reserved.</p>
<td><p>{noise}</p></table><div>{noise}</div></form>"""


def render_page(template: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and article text. The article on page 4 is shorter than its ads."""
    title = generate_text(page_id, 5)
    words_per_paragraph = 1 if page_id == 4 else 60
    paragraphs = [
        generate_text(10 * page_id + k, words_per_paragraph)
        for k in range(2 + page_id % 3)
    ]
    html = template.format(
        n=page_id,
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href=/>{generate_text(page_id + k, 2)}</a>" for k in range(5)
        )
        + "</ul>",
        noise=generate_text(500 + page_id, 20),
        comments="".join(
            f"<div class=c><p>{generate_text(k - page_id, 30)}</p></div>"
            for k in range(page_id % 9)
        ),
    )
    return html, "\n".join([title, *paragraphs])


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_TEMPLATE, NON_SEMANTIC_TEMPLATE, BARE],
    ids=["semantic", "opaque", "bare"],
)
def test_host_wrapper_extracts_exact_article_text(layout):
    htmls, articles = zip(*(render_page(layout, n) for n in range(12)))
    assert extract_cohort_texts(list(htmls)) == list(articles)


@pytest.mark.parametrize("cut", [1, 4, 6, 9])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{title}<section>{first}</section><section>{rest}</section>{others}</main>",
        "<main><section>{title}{first}</section><section>{rest}</section>{others}</main>",
        "{title}<div class=intro>{first}</div><div class=body>{rest}</div>{others}",
        "<div class=intro>{title}{first}</div><section>{rest}</section>{others}",
        "{title}{first}<div class=body>{rest}</div>",
    ],
    ids=range(5),
)
def test_extracts_full_article_split_across_sibling_elements(layout, cut):
    htmls, articles = [], []
    for n in range(8):
        title, paragraphs = generate_text(n, 5), [
            generate_text(100 + 10 * n + k, 40) for k in range(10)
        ]
        first, rest = (
            "<p>" + "<p>".join(part) for part in (paragraphs[:cut], paragraphs[cut:])
        )
        comments = "".join(
            f"<div class=c><p>{generate_text(900 + 9 * n + k, 20)}</div>"
            for k in range(n)
        )
        boilerplate = f"<div class=x>Tell a friend!</div><ul><li><a href=/>{generate_text(n + 50, 4)}</a></ul>"
        boilerplate += f"<div class=y>{comments}</div>"
        headline = f"<h1>{title}</h1>"
        htmls.append(
            layout.format(title=headline, first=first, rest=rest, others=boilerplate)
        )
        articles.append("\n".join([title, *paragraphs]))
    assert extract_cohort_texts(htmls) == articles


def test_constant_text_is_boilerplate_only_when_shared_by_distinct_pages():
    html, article = render_page(NON_SEMANTIC_TEMPLATE, 1)
    assert extract_cohort_texts([html] * 5) == [f"{article}\nTell a friend!"] * 5


def test_preserves_line_shared_by_many_articles():
    bodies = [
        [generate_text(n, 30), "As said before." if n % 2 else "Bye " * n]
        for n in range(1, 11)
    ]
    htmls = [f"<div><p>{first}<p>{second}</div>" for first, second in bodies]
    assert extract_cohort_texts(htmls) == ["\n".join(body).strip() for body in bodies]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    wrapper = Wrapper()
    wrapper.add(
        parse_page("<div><p></p></div><div><h2></h2><ul><li></ul></div><pre></pre>")
    )
    other_page = parse_page("<pre></pre><div><h2></h2><ul><li></ul><p></p></div>")
    match_size, pairs = simple_tree_matching(
        wrapper.root, CollapsedTree.of("html", [other_page])
    )
    assert match_size == 5 and [node for node, _ in pairs.values()] == [
        wrapper.root.children[1]
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>A&amp;B &eacute;&#x21; \n\t<b>bo</b>ld&nbsp;<!-- no --></p>",
            "A&B é! bold",
        ),
        ("<P><b>one<br>two<p>three</i></div>", "one\ntwo\nthree"),
        (
            "<p>a <span class=ad>no</span><span hidden>no</span>b<style>p {}</style>",
            "a b",
        ),
        ("<article>a<ul><li>b<li>c</ul><table><td>d<td>e</table>f", "a\nb\nc\nd\ne\nf"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("plain 1 < 2", "plain 1 < 2"),
        ("<![odd]><p>kept", "kept"),
        (f"<p>a &#{'9' * 5000}; b", "a � b"),
        ("<div>" * 5000 + "deep<script>no</script>", "deep"),
        (
            "".join(f"<p class=c{chr(256 + n)}>x" for n in range(3000)),
            "\n".join("x" * 3000),
        ),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page_markup(html, text):
    assert extract_cohort_texts([html]) == [text]


def test_groups_pages_by_host_and_splits_large_hosts_into_cohorts(spark):
    hosts = {
        "http://Big.example": (NON_SEMANTIC_TEMPLATE, 120),
        "https://u@small.example:80": (BARE, 6),
    }
    rendered_pages = [
        (f"{host}/{n}?q=1", *render_page(template, n))
        for host, (template, count) in hosts.items()
        for n in range(count)
    ]
    pages_df = pages(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(rendered_pages)]
    )
    actual = collect_sorted_rows(extract_main_text(pages_df, cohort_pages=30))
    assert actual == [
        (n, url, article) for n, (url, _, article) in enumerate(rendered_pages)
    ]


def test_null_keys_and_duplicate_rows_do_not_skew_partitions(spark):
    rendered_pages = [
        render_page(SEMANTIC_TEMPLATE, n) for n in [*range(200), *[0] * 200]
    ]
    pages_df = pages(spark, [(None, None, html) for html, _ in rendered_pages])
    extracted_df = extract_main_text(pages_df, cohort_pages=10).select(
        "text", F.spark_partition_id()
    )
    texts, partition_ids = zip(*collect_sorted_rows(extracted_df))
    assert Counter(texts) == Counter(article for _, article in rendered_pages)
    assert max(Counter(partition_ids).values()) < 150


def test_handles_edge_case_rows(spark):
    expected = [(1, None, "no url"), (None, "::", "no id"), (2, "a.example", LONG_TEXT)]
    expected += [(3, "b.example/x", "twice")] * 2
    rows = [(n, url, f"<p>{text}") for n, url, text in expected] + [
        (4, "", None),
        (5, "", ""),
    ]
    pages_df = with_conflicting_columns(pages(spark, rows)).selectExpr("*", "1 AS text")
    actual = collect_sorted_rows(extract_main_text(pages_df))
    assert Counter(actual) == Counter([*expected, (4, "", ""), (5, "", "")])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
