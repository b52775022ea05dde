"""Test that HTML extraction keeps the main content and removes boilerplate. All pages are synthetic."""

import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tellerwatch.llm import dom, queries, style_tree
from tellerwatch.llm.html_extraction import (
    extract_main_text,
    parse_pages,
    site_style_trees,
)
from tests.llm.corpus import create_df, make_clean_text, add_conflicting_columns
from tests.support import assert_same_rows, rows_of

# These layouts have no semantic hints, so boilerplate can only be detected by comparing pages.
NON_SEMANTIC_LAYOUTS = {
    "classes": """<div class=a><a href=/>Home</a> <a href=/x>News</a></div><div class=b>{small_print}</div>
        <div class=c><h1>{title}</h1><p>{first}<div class=d>Buy our paper, only {number} cents!</div><p>{second}</div>
        <div class=e><div class=f><p>{remark}</p></div><div class=f><p>Me too, {title}</p></div></div>""",
    "bare": """<div>Home News</div><div><h1>{title}</h1><div>{first}</div><div>{second}</div></div>
        <div><p>{small_print}</p></div>""",
    "parts": """<div class="a no-ads"><h1>{title}</h1><p>{first}</div><div class=b>{small_print}</div>
        <div class="a no-ads">{second}</div>""",
    "flat": """<div class=a>{remark}</div><h1>{title}</h1><p>{first}<div class=b><pre>{second}</pre></div>
        <div class=c>{remark}</div>""",
    "sections": """<main><h1>{title}</h1><section><p>{first}</section><p>{second}</main><div>{small_print}</div>""",
    "table": """<table><tr><td><p>{small_print}<td><h1>{title}</h1><p>{first}<p>{second}
        <tr><td>Page {number}</table>""",
    "headline": """<h1 class=a>The Daily Site</h1><div id=post-{number}><h1>{title}</h1><p class=b>Tell a friend</p>
        <div class=c><p>{first}</p><blockquote>{second}</blockquote></div></div><p class=d>{small_print}</p>""",
}
SEMANTIC_LAYOUT = """<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style><script>"</p>"</script></head>
    <body><form><div class="page has-sidebar"><header><h1>Site</h1></header><nav>{remark}</nav><!-- <p>no</p> -->
    <div id=cookie-notice>{remark}</div><main><article><header><h1>{title}</h1></header><section><p>{first}</section>
    <div class=ad>{remark}</div><form><button>Send</button>{remark}</form><section><p>{second}<span hidden>x</span>
    </section><footer>{remark}</footer><section id=comments><article>{small_print}</article></section></article>
    </main><aside>{remark}</aside></div></form></body></html>"""


def site(host, layout, n_pages):
    for page_id in range(n_pages):
        parts = {
            name: make_clean_text(size, f"{name}{page_id}")
            for name, size in (("title", 4), ("first", 40), ("second", 9))
        }
        page = layout.format(
            **parts,
            remark=make_clean_text(12, page_id),
            small_print=make_clean_text(200, host),
            number=1_000 + page_id,
        )
        yield (page_id, f"https://{host}.test/{page_id}", page), "\n\n".join(
            parts.values()
        )


def assert_extracted(spark, cases):
    cases = list(cases)
    pages_df = add_conflicting_columns(
        create_df(spark, "pages", [page for page, _ in cases]),
        "text",
        "site",
        "dom",
        "id",
    )
    assert_same_rows(
        extract_main_text(pages_df), [(*page[:2], text) for page, text in cases]
    )


def test_entropy_removes_repeated_boilerplate_without_semantic_markup(
    spark, either_join
):
    sites = (
        site(f"{name}{count}", layout, count)
        for name, layout in NON_SEMANTIC_LAYOUTS.items()
        for count in (2, 9)
    )
    assert_extracted(spark, (case for pages in sites for case in pages))


def test_semantic_markup_removes_non_repeating_boilerplate(spark):
    assert_extracted(
        spark, [*site("one", SEMANTIC_LAYOUT, 1), *site("many", SEMANTIC_LAYOUT, 5)]
    )


def make_article_page(host, layout_class, seed, suffix=""):
    """Return a page row and its expected text, using `layout_class` and the host's shared wrapper and boilerplate."""
    title = make_clean_text(4, f"title{seed}")
    first = make_clean_text(40, f"first{seed}")
    second = f"{make_clean_text(3, seed)} {suffix}".strip()
    page = f"""<div class=all><div class={layout_class}><h1>{title}</h1><div class=x><p>{first}<div class=y>Buy our paper</div>
        <p>{second}</div></div><div class=z>{make_clean_text(200, host)}</div></div>"""
    return (0, f"https://{host}.test/{seed}", page), f"{title}\n\n{first}\n\n{second}"


def test_duplicate_pages_do_not_mark_their_layout_as_boilerplate(spark):
    cases = []
    for host, suffixes in (
        ("exact", [""] * 40),
        ("near", [make_clean_text(3, f"mark{n}") for n in range(40)]),
    ):
        cases += [make_article_page(host, "a", f"a{n}") for n in range(50)] + [
            make_article_page(host, "b", f"b{n}") for n in range(10)
        ]
        cases += [make_article_page(host, "b", "hot", suffix) for suffix in suffixes]
        cases.append(
            (
                (
                    1,
                    f"https://{host}.test/",
                    f"<div class=all><div class=z>{make_clean_text(200, host)}</div></div>",
                ),
                "",
            )
        )
    assert_extracted(spark, cases)


def test_duplicate_rows_do_not_change_extracted_text(spark):
    cases, text = [], make_clean_text(30, "own")
    for host, n_copies in (("once", 1), ("twice", 2)):
        pages = [
            (1, f"https://{host}.test/", f"<{tag} class=own><p>{text}</{tag}>")
            for tag in ("div", "article")
        ]
        cases += [(page, text) for page in pages] * n_copies + [
            make_article_page(host, "a", n) for n in range(5)
        ]
    assert_extracted(spark, cases)


def test_entropy_counts_identical_pages_once(spark):
    pages = [
        (n, "http://a.test", f"<p>{text}")
        for n, text in enumerate(["one", "one", "one", "two"])
    ]
    tree_df = site_style_trees(
        parse_pages(create_df(spark, "pages", pages), "page_id", "url", "html")
    )
    assert_same_rows(
        tree_df.select("chars_per_page", "content"), [(0.0, 0.0), (3.0, 1.0)]
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_semantic_content_when_other_pages_use_tag_for_teaser(spark, tag):
    teaser = f"<{tag}><p>Read our best stories</{tag}>"
    text = make_clean_text(30, "own")
    cases = [
        (
            (
                n,
                "http://a.test/",
                f"<div class=a><p>{make_clean_text(90, n)}</div>{teaser}",
            ),
            make_clean_text(90, n),
        )
        for n in range(40)
    ]
    assert_extracted(
        spark,
        [
            *cases,
            ((40, "http://a.test/", f"<nav>Menu</nav><{tag}><p>{text}</{tag}>"), text),
        ],
    )


SECTIONED_LAYOUTS = {
    "trailing": "<div class=post><h1>{title}</h1><p>{first}<div class=more><h2>{heading}</h2><p>{last}</div></div>",
    "sibling": "<div class=post><h1>{title}</h1><p>{first}</div><div class=more><h2 class=s>{heading}<p>{last}</div>",
    "wrapped": "<div class=post><h1>{title}</h1><p>{first}<h2>{heading}</h2><div class=more><p>{last}</div></div>",
    "bare": "<div class=post><h1>{title}</h1><p>{first}</div><h2>{heading}</h2><p>{last}",
}
SECTIONED_PAGE_WRAPPER = """<div class=t><h2>Yesterday</h2><p>{remark}</div>{article}<div class=u><h2>About us</h2><p>We write
    </div><div class=v><h2>More</h2><p><a href=/>{remark}</a></div><div class=w><h2>3 comments</h2><p>{remark}</div>"""


def test_article_includes_short_sections_starting_with_heading(spark):
    cases = []
    for (name, layout), is_repeated, n in itertools.product(
        SECTIONED_LAYOUTS.items(), (False, True), range(3)
    ):
        heading = "Conclusion" if is_repeated else make_clean_text(2, f"heading{n}")
        parts = {
            "title": make_clean_text(4, f"t{n}"),
            "first": make_clean_text(80, f"f{n}"),
            "heading": heading,
            "last": make_clean_text(9, f"l{n}"),
        }
        page = SECTIONED_PAGE_WRAPPER.format(
            article=layout.format(**parts), remark=make_clean_text(8, n)
        )
        cases.append(
            (
                (n, f"https://{name}-{is_repeated}.test/", page),
                "\n\n".join(parts.values()),
            )
        )
    assert_extracted(spark, cases)


def test_importance_is_one_minus_entropy_across_pages(spark):
    pages = [
        (
            n,
            "http://a.test",
            f"<h1>same</h1><h2>{'xy'[n % 2]}</h2><h3>{'abcd'[n] * 2}</h3>",
        )
        for n in range(4)
    ]
    tree_df = site_style_trees(
        parse_pages(create_df(spark, "pages", pages), "page_id", "url", "html")
    )
    assert_same_rows(
        tree_df.select("chars_per_page", "content"),
        [(0.0, 0.0), (4.0, 0.0), (1.0, 0.5), (2.0, 1.0)],
    )


def test_extracts_text_from_edge_case_pages(spark):
    long_text = make_clean_text(200_000, 1)
    duplicate_case = (
        (5, "http://copies.test/", "<nav>Menu</nav><p>Same<p>Same"),
        "Same\n\nSame",
    )
    no_article = NON_SEMANTIC_LAYOUTS["bare"].format(
        title="", first="", second="", small_print=make_clean_text(200, "bare")
    )
    cases = [
        ((None, None, None), ""),
        ((1, "http://a.test/", ""), ""),
        (
            (2, "no scheme", "a &lt; b\n &amp;&#x20;<b>c</b>d<br>e < f </div><p"),
            "a < b & cd e < f",
        ),
        ((3, None, f"<p>{long_text}"), long_text),
        ((4, "http://deep.test/", "<div>" * 3_000 + "bottom"), "bottom"),
        (
            (
                6,
                "http://tie.test/",
                "<div class=a><p>one</div><div><div class=b><p>two</div></div>",
            ),
            "one",
        ),
        (
            (
                6,
                "http://sequel.test/",
                "<div class=a><p>first</div><div class=b><p>last</div>",
            ),
            "first\n\nlast",
        ),
        ((7, "https://BARE.test/empty", no_article), ""),
    ]
    assert_extracted(
        spark,
        [
            *cases,
            duplicate_case,
            duplicate_case,
            *site("bare", NON_SEMANTIC_LAYOUTS["bare"], 3),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_extracted(spark, [])


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in rows_of(
        queries.read_corpus_table(spark, sample_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ('<p title="a > b">one<P>two', ["one", "two"]),
        (
            "<ul><li>one<ul><li>two</ul>three<li>four</ul>",
            ["one", "two", "three", "four"],
        ),
        ("one<br>line<br> <br/>two", ["one line", "two"]),
        ("one<script>never closed", ["one"]),
        ("one<svg/>two<button>never closed", ["onetwonever closed"]),
        ("one<!-- never closed <p>two", ["one"]),
        ("&amp;lt; &copy &#xD800; &unknown;", ["&lt; © \ufffd &unknown;"]),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert dom.parse(page).texts == blocks


TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div article nav h1 td form main a".split()
]


@given(
    st.lists(
        st.sampled_from([*TAGS, "<div class=x>", "<div class=ad>", "text", "<", "&"])
    ),
    st.randoms(),
)
def test_main_blocks_are_subset_of_page_blocks_for_any_html_and_tree(fragments, rng):
    page = dom.parse("".join(fragments))
    keys = style_tree.node_keys(page, site=1)
    tree = {
        key: style_tree.Node(2, rng.random(), rng.random(), 10 * rng.random())
        for key in keys
    }
    assert set(
        style_tree.main_blocks(page, keys, style_tree.boilerplate_mask(page), tree, 0.5)
    ) <= set(page.texts)
