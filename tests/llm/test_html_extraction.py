"""Test main text extraction on stored pages and synthetic sites."""

import re
from html import unescape

import pytest

from kithstars.llm import queries
from kithstars.llm.html_extraction import extract_main_text, induce_wrappers
from kithstars.llm.page_trees import Page
from kithstars.llm.tree_matching import Template
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, read_stored_rows, table, with_conflicting_columns


def make_site_pages(spark, pages, host="site.example"):
    rows = [(n, f"https://{host}/{n}", html) for n, html in enumerate(pages)]
    return table(spark, rows, "pages")


def extract_texts(pages_df, wrappers=None):
    return [
        row.text
        for row in extract_main_text(pages_df, wrappers).orderBy("page_id").collect()
    ]


def unlabelled_page(n):
    """Build a page without semantic tags or classes. Odd-numbered pages start with a banner."""
    return f"""{"<div><div>Breaking</div></div>" * (n % 2)}
        <div>The Example Gazette, since long ago</div>
        <div><a href="/a">{prose(n + 50, 3)}</a> <a href="/b">{prose(n + 60, 3)}</a></div>
        <div><h1>Story {n}</h1><p>{prose(n)}<p>{prose(-n - 1)}<p>Tell your friends about us.</div>
        <div>{prose("terms", 200)}</div>"""


def test_query_extracts_article_text(spark, data_dir):
    expected = []
    for page_id, url, html in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, data_dir), expected)


def test_wrapper_learns_boilerplate_and_applies_to_new_pages(spark, any_scale):
    pages_df = make_site_pages(spark, map(unlabelled_page, range(14)))
    expected = [f"Story {n}\n\n{prose(n)}\n\n{prose(-n - 1)}" for n in range(15)]
    wrappers = induce_wrappers(pages_df)
    assert extract_texts(pages_df, wrappers) == expected[:14]
    new_pages = [unlabelled_page(14)]
    assert (
        extract_texts(make_site_pages(spark, new_pages, "SITE.example:80"), wrappers)
        == expected[14:]
    )
    assert (
        prose("terms", 200)
        in extract_texts(make_site_pages(spark, new_pages, "other"), wrappers)[0]
    )


def test_article_slot_is_selected_per_host(spark):
    articles = ["Brief.", *(prose(n, 150) for n in range(5))]
    pages = [
        f"<div><p>{article}</div><div><p>{prose(article, 12)}</div>"
        for article in articles
    ]
    assert extract_texts(make_site_pages(spark, pages)) == articles
    assert extract_texts(make_site_pages(spark, pages[:1])) == [prose("Brief.", 12)]


def test_keeps_both_articles_in_rare_layout(spark, any_scale):
    pages = [
        f"<article><p>{prose(n)}</article>" + "<div></div>" * (n % 40)
        for n in range(80)
    ]
    pages.append(f"<article><p>{prose(80)}</article><article><p>{prose(81)}</article>")
    expected = [*map(prose, range(80)), f"{prose(80)}\n\n{prose(81)}"]
    assert extract_texts(make_site_pages(spark, pages)) == expected


def test_learns_boilerplate_from_rare_layouts(spark):
    def make_page(n, layout, footer=""):
        containers = "<div></div>" * (layout % 20) + "<section></section>" * (
            layout // 20
        )
        return f"<article><p>{prose(n)}</p>{footer}</article>{containers}"

    pages = [make_page(n, n // 2) for n in range(80)]
    pages += [
        make_page(n, n, "<blockquote>Tell your friends.</blockquote>")
        for n in range(80, 420)
    ]
    assert extract_texts(make_site_pages(spark, pages)) == list(map(prose, range(420)))


@pytest.mark.parametrize("date", ["", "Monday"])
def test_keeps_article_outside_usual_slot(spark, date):
    headers = [
        f"<div><h1>Story {n}</h1><p class=date>{date * (n + 1)}</p>" for n in range(10)
    ]
    pages = [f"{headers[0]}</div><section><p>{prose(0, 150)}</section>"]
    pages += [f"{headers[n]}<p>{prose(n, 150)}</div>" for n in range(1, 10)]
    page_blocks = [(f"Story {n}", date * (n + 1), prose(n, 150)) for n in range(10)]
    assert extract_texts(make_site_pages(spark, pages)) == [
        "\n\n".join(filter(None, blocks)) for blocks in page_blocks
    ]


def test_unseen_elements_fall_back_to_page_level_extraction(spark):
    pages = [f"<article><p>{prose(n)}</article>" for n in range(6)]
    wrappers = induce_wrappers(make_site_pages(spark, pages[:4]))
    new_pages = [
        f"{pages[4]}<article><p>The end.</article>",
        f"{pages[5]}<div><p>{prose(6, 200)}</div>",
    ]
    expected = [f"{prose(4)}\n\nThe end.", f"{prose(5)}\n\n{prose(6, 200)}"]
    assert extract_texts(make_site_pages(spark, new_pages), wrappers) == expected


def test_aligns_article_after_thousands_of_elements(spark):
    link = "<a href=x>Link</a>"
    filler_builders = {
        "menu": lambda n: f"<nav>{f'<div>{link}</div>' * n}</nav>",
        "table": lambda n: f"<table>{f'<tr><td>{link}' * n}</table>",
        "boxes": lambda n: f"<div>{link}</div>" * n,
    }
    rows, expected = [], []
    for host, make_filler in filler_builders.items():
        for n in range(6):
            article = f"<div><p>{prose(n)}<p>Tell your friends about us.</div>"
            html = f"<div><h1>Story {n}</h1></div>{make_filler(2_000 + n)}{article}"
            rows.append((n, f"https://{host}.example/{n}", html))
            expected.append((*rows[-1][:2], f"Story {n}\n\n{prose(n)}"))
    assert_same_rows(extract_main_text(table(spark, rows, "pages")), expected)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages = [
        f"<nav>{n}</nav><div class=ad-{n}>{n}</div><div><p>{prose(0)}</div>"
        for n in range(9)
    ]
    assert extract_texts(make_site_pages(spark, pages)) == [prose(0)] * 9


def test_strips_boilerplate_and_markup(spark):
    html = """<!DOCTYPE html><head><title>No</title><style>p{}</style></head><header>No</header>
        <div class="page has-sidebar"><div id="cookie-notice">No</div><main><ARTICLE>
        <header><h1>A &amp; B</h1></header><script>x = "</p><p>No"</script><!-- <p>No -->
        <p title="a>b">One <b>tw</b>o<br>three&nbsp;&#x1F600;\n &lt;p&gt; 1 < 2<p hidden>No
        <ul><li>First<li>Second <a href=x>link</a></ul><form><p>No</form><div class="ad">No</div>
        <section id="comments"><article>No</article></section></ARTICLE></main>
        <aside>No</aside></div><footer>No"""
    expected = "A & B\n\nOne two three 😀 <p> 1 < 2\n\nFirst\n\nSecond link"
    assert extract_texts(make_site_pages(spark, [html])) == [expected]


def test_extracts_article_from_page_wrapped_in_form(spark):
    html = '<form><nav>No</nav><article class="comments-open"><h1>Title</h1>Text</article></form>'
    assert extract_texts(make_site_pages(spark, [html])) == ["Title\n\nText"]


def test_tree_matching_skips_inserted_sibling():
    header = "<div class=top></div>"
    base_tree = Page(f"{header}<div class=body><p>a<p>b</div>").nodes
    modified_tree = Page(
        f"{header}<div class=new></div><div class=body><h2>c</h2><p>d</div>"
    ).nodes
    assert Template([base_tree]).align(modified_tree) == {0: 0, 1: 1, 3: 2, 5: 3}
    assert Template([base_tree, modified_tree]).as_tree() == modified_tree


def test_template_has_slot_for_every_input_node():
    containers = "<div><p>a</div><section></section>" * 1_000
    trees = [
        Page(html).nodes
        for html in (f"<h1>b</h1>{containers}", f"{containers}<article>c</article>")
    ]
    template = Template(trees)
    assert [len(template.align(tree)) for tree in trees] == [3_002, 3_002]
    assert len(template.slots) == 3_003


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<a b='", "<!--", "<script ", "&#", "</b", "</div>"]
)
def test_parses_malformed_html_in_linear_time(junk):
    assert Page("<p>kept</p>" + junk * 100_000).blocks[0].text == "kept"


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = [
        (None, None, ""),
        ("", "", ""),
        ("no url", "bare &#" + "9" * 5_000 + "; text", "bare � text"),
        (None, "<div>" * 5_000 + "deep", "deep"),
        ("http://h", "<p>long" * 50_000, "\n\n".join(["long"] * 50_000)),
    ]
    rows = [(n or None, *case) for n, case in enumerate(cases)] * 2
    pages_df = with_conflicting_columns(table(spark, rows, "pages"))
    assert_same_rows(
        extract_main_text(pages_df), [(n, url, text) for n, url, _, text in rows]
    )
    assert extract_texts(make_site_pages(spark, [])) == []
