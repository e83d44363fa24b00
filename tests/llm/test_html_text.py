"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import queries
from gaugeflow.llm.html_text import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_cluster_threshold,
)
from tests.builders import read_table_rows
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import generate_prose

BLOCKS = [
    "The river",
    generate_prose(1),
    "Short.",
    generate_prose(2, 60),
    "Dry",
    "Wet",
    generate_prose(3, 80),
    "End.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p>\n<p>{}</p><ul><li>{}<li>{}</ul><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
BOILERPLATE_TEXT = generate_prose(9, 20)

LAYOUTS = {
    "marked": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}"
    f"<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer><article>{BOILERPLATE_TEXT}</article></article>"
    f"<section id='comments'><article><p>{generate_prose(8, 900)}</p></article></section></main>",
    "named": f"<body class='sidebar'><div class='cookieNotice'>{BOILERPLATE_TEXT}</div>"
    f"<div class='has-sidebar'>{BODY}<p class='ad'>{BOILERPLATE_TEXT}<form><p>{BOILERPLATE_TEXT}</form></div>"
    f"<div class='comment-list'><p>{generate_prose(8, 900)}</p></div>",
    "unmarked": f"<div><ul>{LINKS}</ul></div><div>{BOILERPLATE_TEXT}</div><div>{BODY}</div>"
    f"<div><h3>More</h3><ul>{LINKS}</ul><p>{BOILERPLATE_TEXT}</p></div><div><p>&copy; Nobody</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td><b>Buy</b> <i>now</i></table>",
    "teasers": f"<div>{BODY}</div><div><article><h2>Next</h2><p>{BOILERPLATE_TEXT}</p></article></div>",
    "wrapped": "<div>Hi</div>"
    + "".join(f"<div class='b'><p>{text}</p></div>" for text in BLOCKS),
    "bare": BODY,
    "all in a form": f"<form><nav>{BOILERPLATE_TEXT}</nav>{BODY.replace('<h1', '<h1 id=ad-river')}</form>",
    "unnamed comments": f"<div><div>{BODY}</div><div><h3>Replies</h3>"
    + "".join(
        f"<div class='x'><b>Reader</b><p>{generate_prose(n, 90)}</p></div>"
        for n in range(6)
    ),
    "line breaks": f"<ul>{LINKS}</ul><div>{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "only divisions": f"<div><ul>{LINKS}</ul><div><div>{'</div><div>'.join(BLOCKS)}</div></div>"
    f"<div>{BOILERPLATE_TEXT}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert extract_page_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


def test_text_to_tag_ratio_prefers_prose_over_longer_tag_heavy_text():
    cells = "".join(
        f"<p><b><i>{n}</i></b><img><u><s>kg</s></u></p>" for n in range(300)
    )
    assert extract_page_text(
        f"<div>{cells}</div><div>{generate_prose(1, 50)}<br><br>{BOILERPLATE_TEXT}</div>"
    ) == (f"{generate_prose(1, 50)}\n\n{BOILERPLATE_TEXT}")


def test_decodes_entities_collapses_whitespace_and_skips_hidden_elements():
    page = (
        "<title>No</title><style>p{}</style><p> A&amp;B &lt;p&gt;\n\t<b>bo</b>ld<br>&#x1F30A; "
        "<script>x='</p>'</script><!-- no --><span hidden>no</span><a href=x>link</a>.</p>"
    )
    assert extract_page_text(page) == "A&B <p> bold 🌊 link."


def article(page: str) -> str:
    """Extract the text of a sample page's `<article>` element."""
    blocks = re.split(r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1])
    return "\n\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def test_text_to_tag_ratio_finds_sample_articles_without_semantic_markup(medium_dir):
    pages = [row["html"] for row in read_table_rows(medium_dir, "pages")]
    semantic_tags = re.compile(r'(?:article|nav|footer|div class="ad")>')
    match_count = sum(
        extract_page_text(semantic_tags.sub("div>", page)) == article(page)
        for page in pages
    )
    assert match_count >= 0.99 * len(pages)


def test_page_texts_returns_article_for_each_sample_page(spark, medium_dir):
    pages = collect_rows(queries.read_corpus_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.page_texts(spark, medium_dir), expected)


def test_handles_null_empty_large_and_deeply_nested_pages(spark):
    paragraphs = [generate_prose(n, 10) for n in range(5_000)]
    cases = [(None, ""), ("", ""), (f"<nav>{LINKS}</nav>", ""), ("x", "x"), ("x", "x")]
    cases += [
        ("<p>".join(paragraphs), "\n\n".join(paragraphs)),
        ("<div><b>" * 20_000 + BOILERPLATE_TEXT, BOILERPLATE_TEXT),
    ]
    pages = spark.createDataFrame(
        [(page, "old") for page, _ in cases], "html string, text string"
    )
    assert_rows(
        extract_main_text(pages), [(page, text, len(text)) for page, text in cases]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <![ <!-- &# &#x ; ' p li td svg h1 article main br script class=ad text".split()
            + [
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<svg>",
                "</div>",
                "<div>",
                "<a href>",
                " ",
                "9" * 5000,
            ]
        )
    )
)
def test_malformed_markup_never_raises(parts):
    text = extract_page_text("".join(parts))
    assert text == text.strip()


@pytest.mark.parametrize("cut_off", ["</arti", '<a href="/x', "<!-- no", "<a b=c "])
def test_truncated_markup_is_excluded_from_text(cut_off):
    assert (
        extract_page_text(f"<p>Fish &amp chips &lt{cut_off * 50_000}")
        == "Fish & chips <"
    )
    assert extract_page_text("<p>Fish &amp") == "Fish &"


def test_smoothing_and_threshold():
    assert gaussian_smooth(np.full(2, 3.0), sigma=1) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(13)[6], sigma=1)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_cluster_threshold(np.array([1.0, 2.0, 9.0, 11.0])) == (1 + 10) / 2
