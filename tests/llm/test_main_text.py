"""Tests for main-text extraction on synthetic page layouts and the sample pages."""

import html
import math
import random
import re
import time

import pytest
from hypothesis import given, settings, strategies

from tallyshelf.llm import queries
from tallyshelf.llm.main_text import extract_main_text, main_text
from tallyshelf.llm.page_density import composite_density, find_dense_subtrees
from tallyshelf.llm.page_tree import Node, parse_page
from tests.helpers import create_df, values
from tests.llm.corpora import sort_rows, generate_prose, read_sample_rows

PARAGRAPHS = [
    generate_prose(n, num_words) for n, num_words in enumerate([40, 3, 35, 43])
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
EXPECTED_TEXT = " ".join(["Headline", *PARAGRAPHS])
HEAD = "<h1>Headline</h1>"
TITLE = "<h2>Headline</h2>"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_prose(n, 43)}</p></div>" for n in range(10, 20)
)
AUTHORED_COMMENTS_HTML = "".join(
    f'<div><b><a href="/u">Kalo</a></b><p>{generate_prose(n, 90)}</p></div>'
    for n in range(9)
)
ARTICLE_HALVES = [
    "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS[n : n + 2])
    for n in (0, 2)
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header>{HEAD}
        </header>{ARTICLE_HTML}<aside>See also</aside></article></main><footer>Imprint</footer>""",
    "nameless": f"""<div>{NAV_LINKS_HTML}</div><div><div>{HEAD}{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>
        </div><div>© Example <a href="/terms">Terms</a></div>""",
    "nameless notice": f"<div>{NAV_LINKS_HTML}</div><div>We use cookies.</div><div>{HEAD}{ARTICLE_HTML}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{HEAD}{ARTICLE_HTML}<tr><td><a href='/'>Home</a></table>",
    "long comments": f'<div class="post">{HEAD}{ARTICLE_HTML}</div><div id="userComments">{COMMENTS_HTML}</div>',
    "nameless comments": f"<article>{HEAD}{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section>",
    "comment articles": f"<article>{HEAD}{ARTICLE_HTML}</article><article>{COMMENTS_HTML}</article>",
    "inner advert": f"""<article>{HEAD}<div class="ad-slot">Buy now</div>{ARTICLE_HTML}<form><label>Mail
        </label><input></form><p hidden>No</p><script>let p = "<p>";</script></article>""",
    "wrapping form": f'<form><div class="has-sidebar">{NAV_LINKS_HTML}<div>{HEAD}{ARTICLE_HTML}</div></div></form>',
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div>{HEAD}<div>{ARTICLE_HTML}</div></div>",
    "two parts": f"""<div>{NAV_LINKS_HTML}</div><div>{HEAD}<p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>
        <div>{NAV_LINKS_HTML}</div><div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>""",
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div>Headline<br>{'<br><br>'.join(PARAGRAPHS)}</div>",
    "bare body": f"<body>{NAV_LINKS_HTML}{HEAD}{ARTICLE_HTML}</body>",
    "signed comments": f"<div><div>{HEAD}{ARTICLE_HTML}</div><div>{AUTHORED_COMMENTS_HTML}</div></div>",
    "titled comments": f"<article>{HEAD}{ARTICLE_HTML}<div><h3>10 Comments</h3>{COMMENTS_HTML}</div></article>",
    "nameless advert": f'<div>{HEAD}{ARTICLE_HALVES[0]}<div><a href="/x">Buy</a></div>{ARTICLE_HALVES[1]}</div>',
    "long notice": f"<div><p>{generate_prose(30, 70)}</p></div><div>{NAV_LINKS_HTML}</div><div>{HEAD}{ARTICLE_HTML}</div>",
    "wordy sidebar": f"<div>{HEAD}{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>{generate_prose(31, 900)}</p></div>",
    "site name": f"""<div><h1>A site of many words</h1><p>{generate_prose(32, 9)}</p>{NAV_LINKS_HTML}</div>
        <div><h2>Headline</h2>{ARTICLE_HTML}</div>""",
    "two headlines": f"""<div><div><h1>A site of many words</h1></div><div>{NAV_LINKS_HTML}</div>
        <div class="x">{HEAD}{ARTICLE_HTML}</div><div>© Example</div></div>""",
    "standfirst": f"""<div class="a">{HEAD}<p>{PARAGRAPHS[0]}</p></div>
        <div class="b"><p>{PARAGRAPHS[1]}</p>{ARTICLE_HALVES[1]}</div>""",
    "standfirst and links": f"""<div class="a">{HEAD}<p>{PARAGRAPHS[0]}</p></div>
        <div class="b"><p>{PARAGRAPHS[1]}</p>{ARTICLE_HALVES[1]}{NAV_LINKS_HTML}</div>""",
    "subject in the id": f'<article id="chocolate-chip-cookies">{TITLE}{ARTICLE_HTML}</article>',
    "named layout": f"""<div>{NAV_LINKS_HTML}</div><div class="layout sidebar-right"><div>{TITLE}{ARTICLE_HTML}
        </div><div class="sidebar">{ARTICLE_HALVES[1]}</div><div id="comments">{COMMENTS_HTML}</div></div>""",
    "named wrapper": f'<div class="layout sidebar-right">{TITLE}{ARTICLE_HTML}</div><div>© Example</div>',
    "page-wide form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{TITLE}{ARTICLE_HTML}</article></form>",
    "named sections": f"""<article><h2 id="social-impact">Headline</h2><section id="related-work">
        {ARTICLE_HALVES[0]}</section><div class="acme-ad">Buy now</div>{ARTICLE_HALVES[1]}</article>""",
    "inline furniture": f"""<article>{HEAD}<span class="advert">Buy</span>{ARTICLE_HALVES[0]}
        <ins class="ad">Buy</ins><cookie-banner><p>Accept</cookie-banner>{ARTICLE_HALVES[1]}</article>""",
    "slash in a script": f"<div>{HEAD}<script src=/js/>var secret=1;</script>{ARTICLE_HTML}</div>",
    "long marked sidebar": f'<div>{TITLE}{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div>',
    "oddly named comments": f'<div>{HEAD}{ARTICLE_HTML}</div><div class="acme-comments">{COMMENTS_HTML}</div>',
    "oddly named boxes": f"""<div class="gdpr-cookie-notice">{ARTICLE_HTML * 2}</div><article>{TITLE}
        {ARTICLE_HTML}<div class="newsletter-signup"><h3>Join us</h3><p>Sign up.</p></div></article>""",
    "nameless imprint": f"""<div>{NAV_LINKS_HTML * 3}</div><div>{HEAD}{ARTICLE_HTML}</div>
        <div><p>Example Ltd, 12 High Street, Town. <a href="/terms">Terms</a></p></div>""",
    "deep": f"{'<div>' * 5000}{HEAD}{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head>"
    assert extract_main_text(head + LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "parts",
    [
        f"<section><p>Short.</p></section><section>{ARTICLE_HTML}</section><p>End.</p>",
        f"<div class='text'><p>Short.</p></div><div class='text'>{ARTICLE_HTML}</div>",
        f"<p>Short.</p><table><tr><td>{generate_prose(5, 60)}<td>{generate_prose(6, 60)}<tr><td>1<td>2</table>",
        f"{ARTICLE_HTML}<div><div><b>1999</b><p>Opened.</div><div><b>2004</b><p>Closed.</div></div>",
        f"{ARTICLE_HTML}<div class='wide'><table><tr><td>Year<td>Sales<tr><td>2004<td>12</table></div>",
        f"{ARTICLE_HTML}<p><a href='/source'>The source</a></p>",
    ],
    ids=[
        "sections",
        "boxes",
        "dense table",
        "timeline",
        "boxed table",
        "linked paragraph",
    ],
)
def test_keeps_low_density_sections_without_semantic_markup(parts):
    expected = " ".join(re.sub("<[^>]*>", " ", HEAD + parts).split())
    page = f"<div>{NAV_LINKS_HTML}</div><div>{HEAD}{parts}</div><div>© Example</div>"
    assert extract_main_text(page) == expected


@pytest.mark.parametrize("times", [1, 3, 50])
@pytest.mark.parametrize("ending", [PARAGRAPHS[2:], PARAGRAPHS[3:]])
def test_keeps_trailing_paragraphs_regardless_of_article_length(times, ending):
    ending_html = "".join(f"<p>{paragraph}" for paragraph in ending)
    page = f"<div>{NAV_LINKS_HTML}</div><div>{HEAD}{ARTICLE_HTML * times}</div><div>{NAV_LINKS_HTML}</div><div>{ending_html}</div>"
    assert extract_main_text(page) == " ".join(
        ["Headline", *PARAGRAPHS * times, *ending]
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_linked_tables_code_comments_and_titled_sections(tag):
    table_rows = "".join(
        f'<tr><td><a href="/{n}">Long name {n}</a><td>{n}' for n in range(5)
    )
    content_html = f"""{HEAD}{ARTICLE_HTML}<table>{table_rows}</table><pre><span class="comment"># why </span></pre>
        <section id="cookies"><h2><span id="cookies">Cookies </span></h2><p>Bake them.</section>"""
    expected = " ".join(re.sub("<[^>]*>", " ", content_html).split())
    assert (
        extract_main_text(f"<div>{NAV_LINKS_HTML}</div><{tag}>{content_html}</{tag}>")
        == expected
    )


def test_unlabeled_site_header_does_not_replace_article():
    """The header resembles a headline with a lead paragraph, so it is kept before the article."""
    site_header = f"<div><h1>Site</h1><p>{generate_prose(33, 20)}</p></div>"
    page = f'{site_header}<div class="layout sidebar-right"><article>{TITLE}{ARTICLE_HTML}</article></div>'
    assert extract_main_text(page) == f"Site {generate_prose(33, 20)} {EXPECTED_TEXT}"


def generate_element(rng: random.Random, element_id: str) -> tuple:
    """Generate a random element tree as ``(tag, element_id, content)``.

    The content is a list of children for a ``div``, or the plain and link text lengths for a ``p``.
    """
    if len(element_id) > 1 and (len(element_id) > 4 or rng.random() < 0.4):
        return (
            "p",
            element_id,
            (rng.choice([1, 9, 9, 80, 400]), rng.choice([0, 0, 7, 60])),
        )
    children = [
        generate_element(rng, f"{element_id}{n}") for n in range(rng.randint(1, 4))
    ]
    return "div", element_id, children


def select_content_reference(body: tuple) -> list[str]:
    def compute_stats(element: tuple) -> Node:
        if isinstance(content := element[2], tuple):
            num_links = int(content[1] > 0)
            return Node(
                "",
                None,
                chars=sum(content),
                link_chars=content[1],
                tags=num_links,
                links=num_links,
            )
        totals = {
            name: sum(
                getattr(compute_stats(child), name) + (name == "tags")
                for child in content
            )
            for name in ("chars", "link_chars", "tags", "links")
        }
        return Node("", None, **totals)

    def compute_density(element: tuple) -> float:
        return composite_density(compute_stats(element), body_stats)

    def list_paths(element: tuple) -> list[list[tuple]]:
        child_divs = (
            [child for child in element[2] if child[0] == "div"]
            if element[0] == "div"
            else []
        )
        return [
            [element],
            *([element, *path] for div in child_divs for path in list_paths(div)),
        ]

    def find_densest_path(element: tuple) -> list[tuple]:
        if element[0] == "p":
            return [element]
        return max(
            list_paths(element), key=lambda path: sum(map(compute_density, path[-1][2]))
        )

    body_stats = compute_stats(body)
    path = find_densest_path(body)
    siblings = [
        child for ancestor in path[:-1] for child in ancestor[2] if child not in path
    ]
    threshold = min(map(compute_density, path))
    return [
        path[-1][1],
        *sorted(
            find_densest_path(sibling)[-1][1]
            for sibling in siblings
            if compute_density(sibling) >= threshold
        ),
    ]


def test_dense_subtrees_match_recursive_reference():
    def render_html(element: tuple) -> str:
        tag, element_id, content = element
        if tag == "div":
            return f'<div id="{element_id}">{"".join(map(render_html, content))}</div>'
        link = f'<a href="/">{"y" * content[1]}</a>' * (content[1] > 0)
        return f'<p id="{element_id}">{"x" * content[0]}{link}</p>'

    for seed in range(150):
        body = generate_element(random.Random(seed), "n")
        selected = find_dense_subtrees(
            parse_page("".join(map(render_html, body[2]))).nodes
        )
        primary_id, *other_ids = (node.names or "n" for node in selected)
        assert [primary_id, *sorted(other_ids)] == select_content_reference(body)


def test_decodes_html_entities_and_adds_no_space_around_inline_tags():
    page = "<p> A&amp;B &lt;i&gt;\n\t&#233;<b>t</b>&eacute; <!-- no -->"
    page += "<a href=x>link</a>. </p><p>End"
    assert extract_main_text(page) == "A&B <i> été link. End"


def test_composite_density_matches_formula():
    body = Node("body", None, chars=1000, link_chars=100)
    node = Node("div", body, chars=200, link_chars=20, tags=4, links=2)
    base = math.log(200 / 180 * 20 + 100 / 1000 * 200 + math.e)
    assert composite_density(node, body) == pytest.approx(50 * math.log(10 * 2, base))


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            "< > </ <p> </p> <div </div> <li> <td> </table> <![ <!-- --> <? & &# &#x110000; <svg/> "
            "<script> <a_href=x> </a> <article> <main> </body> <h1> </h1> <div> text _ \0 <form> "
            "<span_class=ad> <div_class=sidebar> <ad-box> <h2> <table>".split(" ")
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments).replace("_", " "))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    ['<p a="', "<p a", "<!--", "<", "<script>", "<div><a href=x>y", "<div><h1>y</h1>z"],
)
def test_large_malformed_html_takes_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages(spark):
    long_text, oversized_entity_html = (
        generate_prose(1, 60_000),
        f"<p>a &#{'9' * 5000}; b",
    )
    pages = [
        None,
        "",
        "just text",
        "just text",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        NAV_LINKS_HTML,
    ]
    pages += [f"<p>{long_text}", oversized_entity_html]
    expected_texts = [
        "",
        "",
        "just text",
        "just text",
        "",
        "",
        " ".join(long_text.split()),
        "a \ufffd b",
    ]
    pages_df = create_df(spark, "html string, text int", [(page, 1) for page in pages])
    extracted_df = pages_df.select("html", main_text("html").alias("main"))
    assert values(extracted_df) == sort_rows(zip(pages, expected_texts))
    assert pages_df.limit(0).select(main_text("html")).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert values(queries.page_texts(spark, sample_dir)) == sorted(expected)


def test_density_finds_sample_articles_without_semantic_markup(large_sample_dir):
    for (page,) in read_sample_rows(large_sample_dir, "pages", "html"):
        non_semantic_page = re.sub(
            r'(</?)(?:nav|article|footer|div class="ad")>', r"\1div>", page
        )
        assert extract_main_text(non_semantic_page) == extract_main_text(page)


def test_handles_null_and_duplicate_page_ids(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, "u", ARTICLE_HTML),
        (1, "u", ARTICLE_HTML),
        (1, None, "<p>Other"),
    ]
    pages_df = create_df(spark, "page_id bigint, url string, html string", rows)
    pages_df.selectExpr("*", "0 AS text").write.parquet(f"{tmp_path}/pages.parquet")
    expected_texts = ["", *[" ".join(PARAGRAPHS)] * 2, "Other"]
    expected = sort_rows(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert values(queries.page_texts(spark, str(tmp_path))) == expected
