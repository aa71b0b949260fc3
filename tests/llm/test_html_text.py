"""Tests for HTML text extraction. All sites, notices and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import dom, html_text, queries
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def extract(spark, rows, wrappers=None):
    extracted = html_text.extract_text(
        create_literal_df(spark, rows, PAGE_SCHEMA), wrappers
    )
    return {row.page_id: row.text for row in extracted.collect()}


def extract_standalone_page(page):
    return html_text._Wrapper(None).extract(dom.parse(page))


def extract_article_text(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def generate_paragraphs(seed):
    return [generate_text(100 * seed + n, 12) for n in range(1 + seed % 7)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &lt;b&gt; &amp;amp; &#233;&eacute; 1 < 2", "plain <b> &amp; éé 1 < 2"),
        (
            "<P>in<B>li</B>ne<br>two\n\t lines<p title='a>b'>open",
            "inline two lines open",
        ),
        (
            '<script>t="</p>"</script><style>p{}</style><!-- <p>x --><p>a</p><script>y',
            "a",
        ),
        (
            "<title>t</title><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        ('<p>a <span class="ad">b<span>c</span>d</span> e</p><p hidden>f</p>', "a e"),
        (
            '<main><p>a</p><div id="userComments"><p>a much longer comment</p></div></main>',
            "a",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>by X</header>b",
            "T b",
        ),
        ('<form class="has-sidebar"><h1>T</h1><p>the body</p></form>', "T the body"),
        (
            '<article class="tag-ads"><h1>T</h1>b</article><aside>a longer aside</aside>',
            "T b",
        ),
        (
            "<p>body</p><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul><ul><li>x<li>y",
            "body x y",
        ),
        (
            "<p>notice</p><div><article><h1>T</h1><p>b</p></article><div>long aside</div>",
            "T b",
        ),
        (
            "<section><h1>T</h1><p>a</p></section><section><h2>U</h2><p>b</p></section>",
            "T a U b",
        ),
        ('<pre>x <span class="comment"># why</span></pre>', "x # why"),
        (
            "<div>a" * 3000 + "<nav>n</nav>" + "</div>b" * 3000,
            " ".join("a" * 3000 + "b" * 3000),
        ),
    ],
    ids=lambda value: value[:25],
)
def test_extracts_page_without_wrapper(page, text):
    assert extract_standalone_page(page) == text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (f"a&#{'1' * 5000};b", "a\ufffdb"),
        (f"a&#{'0' * 5000}65;b &#{'0' * 5000} &#000128578;", "aAb \ufffd 🙂"),
        ("<svg><title/><style type='text/css' /><path d='m0'/></svg>", ""),
        ('<script src="a.js"/><iframe src="b"/>', ""),
        ("<script>a()</script ignored><iframe src=/b/>no frames</iframe>", ""),
        ("<!-->a<!--->b<!-- c --!>", "ab"),
        ("<form action=/search/><p>Search here</p></form>", ""),
        ("<template><template>a</template>b</template>", ""),
        ("<video><source src=a>Cannot play this.</video>", ""),
        ("<p hidden-xs>a</p><p onclick=\"style='display:none'\">b</p>", "a b"),
        ('<p style="color: red; DISPLAY : none">a</p><p style=display:none>b</p>', ""),
    ],
    ids=lambda value: value[:25],
)
def test_unusual_markup_preserves_surrounding_text(markup, text):
    page = f"<article><p>before</p>{markup}<p>after</p></article>"
    assert extract_standalone_page(page).split() == ["before", *text.split(), "after"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from('<p> </p> <div </div> <li> > < " = <!-- &#x0; <nav> x'.split())
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_standalone_page(" ".join(fragments))
    assert text == " ".join(text.split())


def test_tree_matching_preserves_order_and_ancestry():
    page = dom.parse("<h1>a</h1><div><p>b</p><p>same</p></div><ul><li>c<li>d</ul>")
    template = dom.parse("<ul><li>e</ul><h1>f</h1><div><p>same</p><p>g</p></div>")
    _, pairs = dom.match_trees(page, template)
    assert {(a.text, b.text) for a, b in pairs if a.text} == {
        ("a", "f"),
        ("same", "same"),
    }


def test_wrapper_detects_boilerplate_without_semantic_markup(spark):
    def build_page(n):
        body = "".join(f"<p>{text}</p>" for text in generate_paragraphs(n))
        return (
            f"<div><p>{generate_text(1, 90)}</p><p>{generate_text(2, 9)}</p></div>"
            f"<div><h2>Title {n}</h2><div>{generate_text(3 + n % 3, 30)}</div>{body}<p>Do subscribe.</p>"
            f"</div><div>{generate_text(6, 40)}</div>"
        )

    rows = [(n, f"http://a.test/{n}", build_page(n)) for n in range(1, 30)]
    expected = {
        n: " ".join([f"Title {n}", *generate_paragraphs(n)]) for n in range(1, 30)
    }
    assert "subscribe" in extract_standalone_page(build_page(1))
    assert extract(spark, rows) == expected
    wrappers = html_text.induce_wrappers(
        create_literal_df(spark, rows[:15], PAGE_SCHEMA)
    )
    assert extract(spark, rows, wrappers) == expected


def test_duplicates_and_common_lines_are_not_treated_as_boilerplate(spark):
    def build_page(n, texts):
        return f"<!-- {n} --><article><p>{'<p>'.join(texts)}</article>"

    common_lines = ["A line that many articles have."]
    articles = [("copies", generate_paragraphs(3))] * 20 + [
        ("copies", generate_paragraphs(4))
    ]
    articles += [("near", [*generate_paragraphs(5), suffix]) for suffix in "ab"]
    articles += [
        ("lines", common_lines * (n % 3 > 0) + generate_paragraphs(n))
        for n in range(30)
    ]
    rows = [
        (n, f"http://{host}.test/", build_page(n, texts))
        for n, (host, texts) in enumerate(articles)
    ]
    assert extract(spark, rows) == {
        n: " ".join(texts) for n, (_, texts) in enumerate(articles)
    }


def build_div(css_class, texts):
    return f'<div class="{css_class}"><p>{"<p>".join(texts)}</div>'


def test_removes_boilerplate_from_every_recurring_host_layout(spark):
    layouts = ["main"] * 40 + [
        layout for layout in "ant bee cat dog eel fox".split() for _ in range(4)
    ]

    def build_page(n):
        seed = 9_000 + 3 * layouts.index(layouts[n])
        article = build_div("story", [*generate_paragraphs(n), generate_text(seed, 8)])
        return (
            build_div(layouts[n], [generate_text(seed + 1, 60)])
            + article
            + build_div("end", [generate_text(seed + 2, 60)])
        )

    article_ids = [*range(len(layouts)), *[0] * 100]
    rows = [
        (page_id, "http://a.test", build_page(n))
        for page_id, n in enumerate(article_ids)
    ]
    assert extract(spark, rows) == {
        page_id: " ".join(generate_paragraphs(n))
        for page_id, n in enumerate(article_ids)
    }


@pytest.mark.parametrize(
    "tags", [["p"] * 10, ["p", "h3"] * 300], ids=["siblings", "nodes"]
)
def test_static_block_of_any_size_is_boilerplate(spark, tags):
    boilerplate = "".join(
        f"<{tag}>{generate_text(9_000 + n, 20)}</{tag}>" for n, tag in enumerate(tags)
    )
    # Each article has a unique CSS class, so no two pages share a layout.
    articles = [
        build_div(css_class, generate_paragraphs(n))
        for n, css_class in enumerate("abcdefghij")
    ]
    rows = [
        (n, "http://a.test", f"<div>{boilerplate}</div>{article}")
        for n, article in enumerate(articles)
    ]
    assert extract(spark, rows) == {
        n: " ".join(generate_paragraphs(n)) for n in range(10)
    }


def test_edge_case_rows(large_scale):
    words = corpora.generate_words(0, 20_000)
    rows = [
        (1, "http://a.test", None),
        (2, "http://a.test", ""),
        (3, None, "<p>x"),
        (4, "", "y"),
    ]
    rows += [(None, "http://a.test", "<p>" + "<p>".join(words))] * 2
    pages = create_literal_df(large_scale, rows, PAGE_SCHEMA)
    pages = corpora.with_extra_columns(pages, "text", "host", "_wrapper")
    extracted = html_text.extract_text(pages)
    assert extracted.columns == pages.columns
    assert [row.text for row in extracted.collect()] == [
        "",
        "",
        "x",
        "y",
        *[" ".join(words)] * 2,
    ]


def test_empty_input(spark):
    assert extract(spark, []) == {}


def test_sample_extraction_matches_article_text(spark, larger_sample_dir):
    pages = corpora.read_sample_rows(larger_sample_dir, "pages")
    articles = (
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    )
    actual = queries.page_texts(spark, larger_sample_dir).collect()
    assert sorted(actual) == sorted((*row, len(row[-1])) for row in articles)


def test_sample_extraction_without_semantic_markup(spark, larger_sample_dir):
    pages = corpora.read_sample_rows(larger_sample_dir, "pages")[:1_000]
    semantic_markup = re.compile(
        r'<(/?)(?:nav|article|footer|div class="ad")>(?:&copy; \S+)?'
    )
    rows = [
        (n, "http://a.test", semantic_markup.sub(r"<\1div>", p["html"]))
        for n, p in enumerate(pages)
    ]
    assert extract(spark, rows) == {
        n: extract_article_text(page["html"]) for n, page in enumerate(pages)
    }
