"""Test main-text extraction and boilerplate removal across HTML layouts. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.html_extraction import extract_main_text, extract_page_text, page_texts
from blotter.sources.tables import table_from_rows
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 25)
BODY = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>Yes.<p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Part one two Yes. {SECOND}"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in generate_text(4, 30).split()
)
COMMENTS = "".join(
    f"<div><b>Reader {seed}</b><p>{generate_text(seed, 120)}</p></div>"
    for seed in range(10, 16)
)
RESPONSES = "".join(
    f"<article><p>{generate_text(seed, 80)}</p></article>" for seed in range(20, 24)
)
UNTITLED_BODY = BODY.partition("</h1>")[2]

LAYOUTS = {
    "state names": f'<article class="post has-comments tag-social">{BODY}</article><div id=comments>{COMMENTS}</div>',
    "negated name": f'<div class="content no-sidebar">{BODY}</div><div id="comments">{COMMENTS}</div>',
    "utility name": f'<div class="overflow-hidden hasSidebar">{BODY.replace("h1", "h2")}</div>',
    "names run together": f'<article>{BODY}<div class="adbox">{OTHER}</div><div id=commentlist>{OTHER}</div></article>',
    "responses as articles": f"<article>{BODY}<section>{RESPONSES}</section></article>",
    "header of a post": f'<div class="post"><header><h1>Title</h1></header>{UNTITLED_BODY}</div>',
    "named header": f"<div><div class=entry-header><h1>Title</h1></div><div class=entry-text>{UNTITLED_BODY}</div></div>",
    "fallbacks": f'<article>{BODY}<video>{OTHER}</video><div aria-hidden="true">{OTHER}</div></article>',
    "slash in a value": f"<article>{BODY}<script src=/lib/>var a = 1;</script><svg/></article>",
    "menu left open": f"<nav><ul>{LINKS}</ul><main><article>{BODY}</article></main>",
    "highlighted code": BODY.replace(
        "<li>two", '<li><code><span class="token comment">two</span></code>'
    ),
    "heading that links to itself": BODY.replace("Part", '<a href="#part">Part</a>'),
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}<footer>{OTHER}</footer>"
        f"</article><aside><p>{generate_text(5, 400)}</p></aside></main><footer><p>{OTHER}</p></footer>"
    ),
    "named regions": (
        f'<div class="page with-sidebar"><div id="cookieNotice">{OTHER}</div><div class="post">{BODY}'
        f'<div class="ad-slot">{OTHER}</div><form><p>{OTHER}</p><button>Send</button></form></div>'
        f'<section id="comments">{COMMENTS}</section></div>'
    ),
    "meaningless names": (
        f'<div class="w"><div class="a"><ul>{LINKS}</ul></div><div class="b"><p>{OTHER}</p></div>'
        f'<div class="c">{BODY}<ol>{LINKS}</ol></div><div class="d"><h3>More</h3><p>{OTHER}</p></div></div>'
    ),
    "unnamed comments": f'<div class="a">{BODY}</div><div class="b"><h3>Six views</h3>{COMMENTS}</div>',
    "site name as title": f'<div class="a"><h1>Site</h1><p>Motto</div><div class="b">{BODY.replace("h1", "h2")}</div>',
    "no names": (
        f"<div><div><ul>{LINKS}</ul></div><div><p>{OTHER}</p></div><div>{BODY}<div>{OTHER}</div></div>"
        f"<div>{COMMENTS}</div><div>{OTHER}</div></div>"
    ),
    "divisions as paragraphs": (
        f"<div><div><h1>Title</h1><div>{FIRST}</div><div>Part one</div><div class=c><pre>two</pre></div>"
        f"<div>Yes.</div><div><p>{SECOND}</div></div><div><p>{OTHER}</div></div>"
    ),
    "bare table": f"<table><tr><td>{OTHER}<tr><td><ul>{LINKS}</ul><td>{BODY}<td><p>{OTHER}<tr><td>{OTHER}</table>",
    "table": f'<table><tr><td class="l"><ul>{LINKS}</ul><td class="m">{BODY}<td class="r">{OTHER}</table>',
    "all in a form": f'<form><div class="x">{BODY}</div><div class="y">{OTHER}</div></form>',
    "title apart": f'<div><h1>Title</h1><div class="t">{UNTITLED_BODY}</div></div><div id=z>{OTHER}</div>',
    "cut off": f'<title>Tab</title><SCRIPT>a = "</p><p>" < 1</SCRIPT ><!-- <p>no</p> --><article>{BODY}<img alt="cut',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><style>p{{top:0}}</style></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_handles_entities_whitespace_and_inline_markup():
    html = (
        "<p title='a > b'>  caf&eacute; &amp;lt;\n\t un<b>bro</b>ken <a href=x>link</a>&#33; 1 < 2<br>next&nbsp;line"
        '<span hidden>unseen</span><span style="display: none">unseen</span><p>last'
    )
    assert extract_page_text(html) == "café &lt; unbroken link! 1 < 2 next line last"


def test_keeps_nested_articles_when_they_are_the_only_content():
    entries = " ".join(generate_text(seed, 80) for seed in range(20, 24))
    assert (
        extract_page_text(f"<article><h1>Title</h1>{RESPONSES}</article>")
        == f"Title {entries}"
    )


def test_keeps_all_tied_dom_paths():
    assert (
        extract_page_text(f"<div class=a><p>{FIRST}</div><div class=b><p>{FIRST}</div>")
        == f"{FIRST} {FIRST}"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&#; !-",
                "p",
                "a href",
                "li",
                "td",
                "script",
                "<b>",
                "</p>",
                "9" * 5000,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    long_text = generate_text(6, 60_000)
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{OTHER}</nav>": "",
        "bare 😀": "bare 😀",
        "<div>" * 20_000 + long_text: long_text,
    }
    rows = [(None, None, html) for html in expected_by_html] * 2
    schema = "page_id bigint, url string, html string"
    result_df = extract_main_text(
        with_conflicting_columns(table_from_rows(spark, rows, schema)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert_same_rows(
        result_df,
        [(None, None, text, len(text)) for text in expected_by_html.values()] * 2,
    )
    assert extract_main_text(table_from_rows(spark, [], schema)).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
