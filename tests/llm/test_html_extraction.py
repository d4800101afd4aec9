"""All pages, hosts and user comments in these tests are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.llm.html_extraction import (
    extract_main_text,
    main_text,
    select_content_paths,
)
from tests.compare import collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    generate_sentence,
    table,
    add_conflicting_columns,
)

BODY = generate_sentence(1, 30)
CHATTER = generate_sentence(2, 200)
MENU = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(5))
# In each layout, @ is a placeholder for the article and ~ for boilerplate that is longer than the article.
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>@</article><aside>~</aside><footer>Legal",
    "classes": '<div id="page"><div class="cookieNotice">OK?</div><div class="post">@</div><div class="comments">~',
    "bare": f"<title>Site</title><ul>{MENU}</ul>@<form><label>Search</label><input></form>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>@<tr><td>Legal</table>",
    "wrapped in a form": "<form><div>Sign in</div><main>@</main></form>",
    "with a sidebar": '<body class="sidebar"><div class="has-sidebar"><div class="entry">@</div><div id="sidebar">~',
    "furniture inside": '<article><div class="ad">Buy</div>@<section id="comments"><article>~</article></section>',
    "described by its setting": '<div class="post comments-open">@</div><div class="content sidebar">~',
    "with nested replies": "<article>@<article>~</article></article>",
    "hidden parts": '<article><p hidden>~</p>@<div style="display: none">~</div><span class="share">Share</span>',
}


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    html = layout.replace("@", f"<h1>Title</h1><p>{BODY}<p>End.</p>").replace(
        "~", CHATTER
    )
    assert main_text(html, [])[0] == f"Title {BODY} End."


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy; 1 < 2", "a &lt; b é😀 © 1 < 2"),
        (
            "<p> one\n\t two </p>\n<p></p><p>un<b>bro</b>ken<br>line",
            "one two unbroken line",
        ),
        (
            '<script>let t = "</p><p>no";</script><style>p{}</style><!-- <p>no --><p title="a > b">yes',
            "yes",
        ),
        (
            '<p><b>open<br><p>next</p></i></div><P>LAST <a href="/">link</a>',
            "open next LAST link",
        ),
        (
            "<header><h1>Title</h1><p>Posted today</p></header><p>same<p>same",
            "Title same same",
        ),
        (
            f"<h2>Short</h2><section><p>{CHATTER}</section><div>x</div>",
            f"Short {CHATTER} x",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><pre> c\n d</pre>",
            "one two a b c d",
        ),
    ],
)
def test_text_is_decoded_and_joined_without_loss(inner, expected):
    assert main_text(f"<article>{inner}</article><p>Outside", [])[0] == expected


def test_decodes_numeric_character_references_of_any_length():
    html = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000}; &#x{'f' * 5000}; &#0001114109;"
    assert main_text(html, [])[0] == "A \ufffd \ufffd \ufffd \U0010fffd"


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!---->", "<!-- a > b --!>"])
def test_html_comment_termination_matches_browser_behavior(comment):
    assert (
        main_text(f"<article><p>before {comment}after<p>more</article>", [])[0]
        == "before after more"
    )


@pytest.mark.parametrize(
    "part",
    ["<section>{}</section>", '<div class="q1">{}</div><div class="q2">Buy</div>'],
)
def test_merges_article_sections_under_shared_title(part):
    html = (
        f'<div class="w"><h1>Title</h1>{part.format(CHATTER)}{part.format(BODY)}</div>'
    )
    assert main_text(html, [])[0] == f"Title {CHATTER} {BODY}"


@given(
    st.lists(
        st.sampled_from(
            ["<a href>x", *'<div> </div> <p> <ul> </ul> <td> <tr> </a> < ="'.split()]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(parts):
    text, _ = main_text("".join(parts), ["body>div"])
    assert text == " ".join(text.split())


def test_host_content_path_overrides_page_level_heuristic(spark):
    def build_page(class_id, article, replies):
        return f'<div class="k{class_id}x"><p>{article}</div><div class="zq"><p>{replies}</div>'

    rows = [
        (n, f"https://Gazette.example/{n}", build_page(n, BODY, "Nice"))
        for n in range(9)
    ]
    comment_heavy_page = build_page(77, "Brief.", CHATTER)
    rows += [
        (9, "http://me@gazette.example:80/9", comment_heavy_page),
        (10, "https://other.example/", comment_heavy_page),
    ]
    rows += [
        (11, "https://gazette.example/11", build_page(5, "", "Nice")),
        (12, "//gazette.example", "<main>Own</main>"),
    ]
    actual = collect_sorted(
        extract_main_text(pages(spark, rows)), "page_id", "text", "content_path"
    )
    assert actual[8:] == [
        (8, BODY, "body>div.k*x"),
        (9, "Brief.", "body>div.k*x"),
        (10, CHATTER, "body>div.zq"),
        (11, "", "body>div.k*x"),
        (12, "Own", "body>main"),
    ]


def test_content_paths_are_ordered_by_votes_then_path(spark):
    votes = [
        ("h", "c", 3),
        ("h", "b", 3),
        ("h", "a", 2),
        ("h", "y", 1),
        ("h", "z", 1),
        ("i", "z", 1),
    ]
    content_paths_df = select_content_paths(
        table(spark, "host string, path string, votes long", votes), 0.2
    )
    assert collect_sorted(content_paths_df) == [("h", ["b", "c", "a"]), ("i", ["z"])]


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence(3, 100_000)
    rows = [
        (1, "https://a.example", None),
        (2, "", ""),
        (3, None, "plain"),
        (3, None, "plain"),
    ]
    rows += [
        (None, "no host", "<div>" * 20_000 + f"<p>{long_text.replace(' ', '<p>')}")
    ]
    result = extract_main_text(
        add_conflicting_columns(pages(spark, rows)).withColumn("text", lit("stale"))
    )
    assert collect_sorted(result, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
        (None, long_text),
    ]
    assert_conflicting_columns_unchanged(result)
    assert extract_main_text(pages(spark, [])).isEmpty()
