"""Tests for main text extraction. The pages are synthetic and are not in the decision tree's training data."""

import re
from html import unescape

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.support import create_df, collect_sorted_tuples
from wattshed.llm import queries
from wattshed.llm.html_blocks import extract_text_blocks
from wattshed.llm.main_text import (
    SplitNode,
    extract_main_text,
    load_labelled_examples,
    extract_page_text,
    train_block_tree,
)

LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_text(n, 2)}</a>" for n in range(4))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(9, 35)
LONG_BOILERPLATE_TEXT = generate_text(8, 400)
VISIBLE_TAGS = [
    *"article aside b br div h1 h2 header li main p td tr".split(),
    "a href=#x",
    "div class='ad post'",
]
LAYOUTS = [
    f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><article>@</article><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    f"<div>{BOILERPLATE_TEXT}</div><main><article>@<div class='adSlot'>{BOILERPLATE_TEXT}</div></article><div>{BOILERPLATE_TEXT}</div></main>",
    f"<DIV ID=cookie_bar>{BOILERPLATE_TEXT}</DIV><div class=story>@</div><div class='user-comments'><p>{BOILERPLATE_TEXT}<p>Yes</div>",
    f"<form><div class='with-sidebar'>{LINKS}<main>@</main><div class=sidebar>{generate_text(1, 5)}</div></div></form>",
    f"<article>@<form><p>{BOILERPLATE_TEXT}<textarea>x</textarea></form><p hidden>{BOILERPLATE_TEXT}<section id=comments>{BOILERPLATE_TEXT}",
    f"<div>{BOILERPLATE_TEXT}</div><div>{LINKS}<div>@</div><div><div><p>{BOILERPLATE_TEXT}</div></div></div><div>{BOILERPLATE_TEXT}</div>",
    f"{LINKS}@{LINKS}<p>{generate_text(3, 4)}",
    f"<table><tr><td>{LINKS}<td>@<tr><td>{LINKS}<td>© {generate_text(2, 3)}</table>",
    f"<main>@</main><div><article><h3>{generate_text(4, 4)}</h3><p>{BOILERPLATE_TEXT}</article></div>",
    f"<div>{LINKS}</div><div>@<section><article><p>{BOILERPLATE_TEXT}</article><article>Yes</article></section></div>",
    f"<article>@<section><article><p>{BOILERPLATE_TEXT}</article><article><p>Yes</article></section></article>",
    f"<article>@</article><article><h2>{generate_text(4, 4)}</h2><p>{BOILERPLATE_TEXT}</article>",
    f"<article class='post sponsored'>@</article><div id=comments><p>{LONG_BOILERPLATE_TEXT}</div>",
    f"<div class='post tag-social has-comments'>@</div><div id=comments><p>{LONG_BOILERPLATE_TEXT}</div>",
    f"<div class=sidebar-layout><main>@</main><article>Yes</article></div><footer>{LONG_BOILERPLATE_TEXT}</footer>",
    f"<article>@</article><aside><h2>More</h2><article><h3><a href=/other>{generate_text(4, 4)}</a></h3></article></aside>",
    f"<article>@<div aria-label=Advertisement><p>{BOILERPLATE_TEXT}</div></article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_labelled_examples(spark))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &nosuch; 1 < 2",
            ["<p> &amp; é😀 &nosuch; 1 < 2"],
        ),
        (
            "<title>t</title><script>a = '</p><p>x'</SCRIPT ><style>p{}</style><!-- <p>c -->kept",
            ["kept"],
        ),
        (
            "<p title='a > b' data-x=it's>one<svg><text>no</text></svg><button>no</button>",
            ["one"],
        ),
        ("cut<a href='x", ["cut"]),
        ("cut<!-- never closed <p>no", ["cut"]),
        ("<![odd]>cut</div></b><script>never closed", ["cut"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div><b>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_blocks_from_malformed_html(html, expected):
    assert [text for text, _ in extract_text_blocks(html)] == expected


@settings(
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS))))
def test_preserves_words_and_order_with_arbitrary_tag_nesting(tags):
    html = "".join(f"<{closing}{tag}> {n} " for n, (closing, tag) in enumerate(tags))
    assert " ".join(text for text, _ in extract_text_blocks(html)).split() == list(
        map(str, range(len(tags)))
    )


def test_block_features_include_neighbour_word_count_and_link_density():
    _, (_, features), _ = extract_text_blocks(
        "<p><a href=x>all link</a><p>one two three<p>half<a href=x>link</a>"
    )
    assert features[:6] == (3, 0.0, 2, 1.0, 1, 0.5)


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(tree, layout):
    title, *paragraphs = (
        generate_text(n, length) for n, length in enumerate([5, 60, 3, 25, 40])
    )
    html = layout.replace(
        "@", f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    )
    assert extract_page_text(html, tree).split("\n\n") == [title, *paragraphs]


@pytest.mark.parametrize(
    "container", ["<article>@</article>", "<div class=post>@</div>", "<main>@</main>"]
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_keeps_linked_headings_and_sentences_but_drops_link_lists(
    tree, container, heading
):
    blocks = [
        f"<{heading}><a href=/self>{generate_text(0, 5)}</a></{heading}>",
        f"<p>{generate_text(1, 60)}",
        f"<h3><a href='#part'>{generate_text(2, 3)}</a></h3>",
        f"<p>{generate_text(3, 25)}",
        f"<p>Read <a href=/paper>{generate_text(4, 6)}</a> first.",
        f"<p>{generate_text(5, 40)}",
    ]
    html = f"<h1><a href=/>Logo</a></h1>{LINKS}" + container.replace(
        "@", "".join(blocks) + LINKS
    )
    assert extract_page_text(html, tree).split("\n\n") == [
        re.sub("<[^>]*>", "", block) for block in blocks
    ]


@pytest.mark.parametrize(
    "above", ["<h1>{}</h1><p>{}</p>", "<article><h1>{}</h1><p>{}</p></article>"]
)
def test_article_after_title_and_summary_is_not_classified_as_teaser(tree, above):
    html = (
        above.format(generate_text(0, 5), generate_text(1, 20))
        + f"<article><p>{generate_text(2, 60)}</article>"
    )
    assert extract_page_text(html, tree).endswith(generate_text(2, 60))


def test_decision_tree_fits_training_labels(spark):
    pages = [
        (f"<p>{generate_text(n, 2)}<p>{generate_text(n, 10)}", generate_text(n, 2))
        for n in range(5)
    ] + [(None, None)]
    labelled_pages = create_df(spark, "html string, main_text string", *pages)
    assert train_block_tree(labelled_pages) == SplitNode("words", 6, True, False)
    assert train_block_tree(labelled_pages.limit(0)) is True


def test_handles_null_empty_duplicate_and_very_long_pages(spark, tree):
    paragraphs = [generate_text(n, 30) for n in range(3000)]
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", "<article><p>" + "<p>".join(paragraphs)),
    ]
    pages = create_df(spark, "page_id long, url string, html string", *rows).selectExpr(
        "*", "1 as text"
    )
    expected = [
        (None, None, ""),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", "\n\n".join(paragraphs)),
    ]
    assert collect_sorted_tuples(extract_main_text(pages, tree)) == expected
    assert extract_main_text(pages.limit(0), tree).isEmpty()


def test_query_returns_article_text_for_each_page(spark, small_tables):
    expected = []
    for page in queries.read_corpus(spark, small_tables, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(fragment).split())
                    for fragment in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_tuples(queries.page_main_text(spark, small_tables)) == sorted(
        expected
    )
