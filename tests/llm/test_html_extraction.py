"""Test markup-based and entropy-only main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import prose, stored
from vacantia.llm import queries
from vacantia.llm.html_extraction import extract_main_text, build_style_tree
from vacantia.llm.html_outline import parse_outline

PAGES_SCHEMA = "page_id bigint, url string, html string"


def line(rng, n_words):
    return " ".join(prose(rng, n_words).split())


def make_pages_df(spark, pages, host="news.example"):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"https://{host}/{i}", page) for i, page in enumerate(pages)],
    )


def collect_texts(df):
    return [text for _, text in sorted(collect_tuples(df, "page_id", "text"))]


def expected_article_text(page):
    article_html = re.search("(?s)<article>(.*)</article>", page)[1]
    blocks = (
        re.sub("<[^>]*>", "", block) for block in re.split("</?p>|</?h1>", article_html)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_query_extracts_every_article(spark, data_dir):
    expected = {
        page_id: expected_article_text(page)
        for page_id, page in stored(data_dir, "pages", "page_id", "html")
    }
    actual = collect_tuples(
        queries.main_text_query(spark, data_dir), "page_id", "text", "n_chars"
    )
    assert_same_rows(
        actual, [(page_id, text, len(text)) for page_id, text in expected.items()]
    )


def test_removes_boilerplate_without_markup_hints_despite_duplicate_pages(spark, rng):
    legal_text = line(rng, 300)
    offers = [line(rng, 20) for _ in range(2)]
    articles = [
        (line(rng, 4), line(rng, 30), "Shared closing line.") for _ in range(20)
    ]
    pages = [
        f"<div><div>Home World Sport</div><div>{offers[i % 2]}</div></div>"
        f"<div><h2>{title}</h2><p>{body}<p>{closing}</div>"
        f"<div><div>{legal_text}</div><div>Served in {i} ms</div></div>"
        for i, (title, body, closing) in enumerate(articles)
    ]
    actual = collect_texts(
        extract_main_text(
            make_pages_df(spark, pages + pages[:1] * 200), use_markup=False
        )
    )
    assert actual == ["\n\n".join(article) for article in articles + articles[:1] * 200]


def test_list_unique_to_duplicated_article_is_not_boilerplate(spark, rng):
    bodies = [f"<p>{line(rng, 30)}" for _ in range(9)] + [
        "<p>Steps:<ul><li>Stir</ul>"
    ] * 2
    pages = [
        f"<div>Menu</div><div>{body}</div><aside>{i}</aside>"
        for i, body in enumerate(bodies)
    ]
    assert (
        collect_texts(extract_main_text(make_pages_df(spark, pages)))[-2:]
        == ["Steps:\n\nStir"] * 2
    )


def test_importance_equals_style_and_content_entropy(spark):
    content_variants = ["<div>a</div>", "<div>a</div>", "<div>b</div>", "<div>b</div>"]
    style_variants = ["<ul></ul>", "<ul></ul>", "<ol></ol>", "<ol></ol>"]
    pages = [
        f"<div>same</div>{c}<div>p{i}{s}</div>"
        for i, (c, s) in enumerate(zip(content_variants, style_variants))
    ]
    tree_df = build_style_tree(make_pages_df(spark, pages)).filter("chars > 0")
    assert_same_rows(
        collect_tuples(tree_df, "chars", "pages", "styles", "presentation", "content"),
        [(4.0, 4, 1, 0.0, 0.0), (1.0, 4, 1, 0.0, 0.5), (2.0, 4, 2, 0.5, 1.0)],
    )


def test_single_page_hosts_and_edge_cases_fall_back_to_markup(spark, rng):
    long_text = line(rng, 100_000)
    cases = {
        "<header><h1>Site</h1></header><div class='cookieBanner'>Cookies?</div><main><article>"
        "<header><h1>Title</h1></header><p>One<br>two &amp; <b>th</b>ree&#x21;<script>x='</p>'"
        "</script><aside>See also</aside><ul><li>a<li>b</ul><p>End <span hidden>no</span>here"
        f"<form>Sign up</form></article><section id=comments><article>{line(rng, 20)}</article>"
        "</section></main><footer>Legal": "Title\n\nOne two & three!\n\na\n\nb\n\nEnd here",
        "<article><header>Top</header><div><p class=x>Some text</div>": "Top\n\nSome text",
        "<form><nav>Menu</nav><div><h1>Wrapped</h1>in a form</div></form>": "Wrapped\n\nin a form",
        "<div><a href=/a>A link</a> <a href=/b>more</a></div><div>Plain text</div>": "Plain text",
        "<nav>Only a menu</nav><footer>and a footer</footer>": "",
        " bare\t\ntext </p></div> <![ odd ]> more": "bare text more",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
        "": "",
        None: "",
    }
    rows = [
        (i, f"http://host{i}.example", page, "x", 1) for i, page in enumerate(cases)
    ]
    rows += [(None, None, "<p>Nowhere", None, None)] * 2
    pages_df = make_df(spark, f"{PAGES_SCHEMA}, text string, layout bigint", rows)
    expected = [*enumerate(cases.values()), (None, "Nowhere"), (None, "Nowhere")]
    assert_same_rows(
        collect_tuples(extract_main_text(pages_df), "page_id", "text"), expected
    )


FRAGMENTS = (
    "< > </ <p> </p> <div> </div> <script> <!-- <![ <? <a href= ' & &# &#x x <td> <svg>"
)


@given(
    st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_arbitrary_markup_parses_to_topologically_ordered_tree(page):
    nodes, blocks = parse_outline("host", page)
    assert all(node.parent < node_index for node_index, node in enumerate(nodes))
    assert all(
        node_index < len(nodes) and text == text.strip() != ""
        for node_index, text in blocks
    )


@pytest.mark.parametrize("reference", ["&#" + "9" * 5000 + ";", "&#xD800;", "&#0;"])
def test_invalid_character_references_decode_to_replacement_character(reference):
    assert parse_outline("host", f"a{reference}b")[1] == [(0, "a�b")]
