import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platelot.llm.html_extraction import extract_main_text, extract_page_text
from tests.support import collect_column, make_df

LONG_PARAGRAPH = (
    "The council met on Monday, and after a long debate it agreed to rebuild the bridge. "
    * 3
)
ARTICLE = (
    f"<h1>New bridge</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><h2>Costs</h2><ul><li>Steel<li>Stone</ul>"
    f"<p>See <a href='/plan'>the plan</a>, <b>now</b>.<blockquote><p>At last</p></blockquote>"
    f"<table><tr><td>1<td>2</table><p>{LONG_PARAGRAPH}</p>"
)
EXPECTED_LINES = [
    "New bridge",
    LONG_PARAGRAPH.strip(),
    "Short.",
    "Costs",
    "Steel",
    "Stone",
    "See the plan, now.",
]
EXPECTED_LINES += ["At last", "1", "2", LONG_PARAGRAPH.strip()]
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>All the news, daily</a></li></ul>"
BOILERPLATE_TEXT = "We value your privacy, and so do our partners. Please accept, or change your settings."
READER_COMMENT = (
    f"<div><b>A reader</b><p>{BOILERPLATE_TEXT} I disagree, strongly.</p></div>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><main><article>{ARTICLE}"
    f"<aside>{BOILERPLATE_TEXT}</aside><form><p>{BOILERPLATE_TEXT}<button>Go</button></form></article>"
    f"<section id=comments>{f'<article><p>{LONG_PARAGRAPH}</p></article>' * 9}</section></main>"
    f"<footer>{BOILERPLATE_TEXT}</footer>",
    "named": f"<div class=cookieNotice>{BOILERPLATE_TEXT}</div><div class='page sidebar-left'>"
    f"<div class='post has-comments'>{ARTICLE}<div class='ad-300'>{BOILERPLATE_TEXT}</div></div>"
    f"<div id=sidebar><p>{LONG_PARAGRAPH}</div><div class=comment-list>{READER_COMMENT * 5}</div></div>",
    "opaque": f"<div class=a>{MENU}</div><div class=b><p>{BOILERPLATE_TEXT}</div><div class=c><div class=d>"
    f"{ARTICLE}</div><div class=e><h3>Readers</h3>{READER_COMMENT * 30}</div></div><div class=f>{BOILERPLATE_TEXT}",
    "unnamed": f"<div>{MENU}</div><div>{ARTICLE}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
    "table": f"<table><tr><td>{MENU}<p>{BOILERPLATE_TEXT}<td>{ARTICLE}<tr><td>{BOILERPLATE_TEXT}</table>",
    "form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><div class=footer>{BOILERPLATE_TEXT}</div></form>",
    "appendix": f"<article>{ARTICLE}<section><h3>2 Comments</h3>{READER_COMMENT * 2}</section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Title</title><style>p{}</style><script>x='</p><p>no'</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}").split(
            "\n"
        )
        == EXPECTED_LINES
    )


@pytest.mark.parametrize(
    "layout",
    [
        f"<form><div class=menu>{MENU}</div><div>%s</div></form>",
        f"<div class=sidebar-left><aside>{BOILERPLATE_TEXT}</aside><article>%s</article></div><footer>{BOILERPLATE_TEXT}",
        "<header><h1>Site</h1></header><div class='post comments-open'>%s</div>",
    ],
    ids=["form", "sidebar", "comments"],
)
def test_article_without_h1_is_not_treated_as_boilerplate(layout):
    assert (
        extract_page_text(layout % ARTICLE.replace("h1>", "h2>")).split("\n")
        == EXPECTED_LINES
    )


def test_list_items_nested_in_unclosed_tags_parse_in_linear_time():
    page = "<li><ul>" + "<span>" * 30_000 + "<li>item</li>" * 30_000
    start_time = time.process_time()
    assert extract_page_text(page).split("\n") == ["item"] * 30_000
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;amp; b&nbsp;\n\t&#x1F600;&lt;i&gt; </p>", "a &amp; b 😀<i>"),
        ("<article><p><b>one<br><p>t<i>w</i>o<!-- no --></article>", "one\ntwo"),
        (
            f"<div>{BOILERPLATE_TEXT}</div><article><p>Hi.</p><p>Hi.</p></article>",
            "Hi.\nHi.",
        ),
        ("<p>seen<span hidden>no</span><p style='display: none'>no", "seen"),
        (f"<nav>{BOILERPLATE_TEXT}</nav><div>{MENU}</div>", ""),
        ("plain text, 1 < 2 &c", "plain text, 1 < 2 &c"),
        ("<p>cut off<a href='", "cut off"),
        ("<![odd]><p>&#" + "9" * 5000 + ";</p></div></p>", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>Text.</p><label>Your email:</label><input></article>", "Text."),
        (
            "<article><div><h2>Comments</h2><p>They begin with #.",
            "Comments\nThey begin with #.",
        ),
        (
            f"<form><h2>Subscribe</h2><p>{BOILERPLATE_TEXT}</form><article></article>",
            "",
        ),
        (
            f"<div class=sidebar><h2>About</h2><p>{LONG_PARAGRAPH}<div class=ad>Buy</div></div><footer>Us",
            "",
        ),
    ],
    ids=range(13),
)
def test_handles_short_and_malformed_pages(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[-'\" x", *"p li td tr table h1 article nav a".split()]
        )
    )
)
def test_arbitrary_markup_does_not_raise(parts):
    for html in ("".join(parts), "".join(f"<{part}>." for part in parts)):
        assert "\n\n" not in extract_page_text(html)


def test_returns_text_for_every_row(spark):
    long_page = f"<p>{LONG_PARAGRAPH}" * 3000
    rows = [(None, 1), ("", 2), ("<p>a", 3), ("<p>a", 3), (long_page, None)]
    texts = collect_column(
        extract_main_text(make_df(spark, "html string, text int", rows)), "text"
    )
    assert texts == ["", "", "a", "a", "\n".join([LONG_PARAGRAPH.strip()] * 3000)]
