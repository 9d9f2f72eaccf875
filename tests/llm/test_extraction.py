"""Tests for main-text extraction. All pages are synthetic."""

import dataclasses
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.extraction.classifier import FEATURES, Weights
from tastemill.llm.extraction.main_text import extract_main_text, main_text
from tastemill.llm.extraction.min_cut import min_cut_source_set
from tastemill.llm.extraction.training import train_weights
from tests.llm import layouts
from tests.llm.corpus import random_text, with_conflicting_columns

ONE = random_text(40, 1)
TWO = random_text(25, 2)
OTHER = random_text(45, "other")
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(5)) + "</ul>"
COMMENTS = "".join(
    f"<div><div>Reader {n}</div><p>{random_text(30, n)}</p></div>" for n in range(3, 7)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU}</nav><main><article>{BODY}"
        f"</article><aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>"
    ),
    "class_names": (
        f'<div class="cookie-bar">{OTHER}</div><div id="mainContent">{BODY}</div>'
        f'<div class="col sidebar"><p>{OTHER}</p></div><div id=comments>{COMMENTS * 5}</div>'
    ),
    "no_names": (
        f"<div>{MENU}</div><div>We use cookies here.</div><div><div>{BODY}</div>"
        f"<div><h3>More</h3>{MENU}</div></div><div>{COMMENTS}</div><div>© Someone</div>"
    ),
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved</table>",
    "furniture_inside": (
        f'<article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad-slot">{OTHER}</div>'
        f"<p>Short.</p><div>Advertisement</div><form><label>Mail</label><button>Go</button></form>"
        f"<p>{TWO}</p>{MENU}<article><p>{OTHER}</p></article><footer>Tags</footer></article>"
    ),
    "unnamed_comments": f"<main><article>{BODY}</article><section>{COMMENTS * 4}</section></main>",
    "long_talk": f"<div>{BODY}</div><div>{COMMENTS * 4}</div>",
    "sections": (
        f"<div>{MENU}</div><div><section><h1>Title</h1><p>{ONE}</p></section>"
        f"<section><p>Short.</p><p>{TWO}</p></section></div>"
    ),
    "headline_above": (
        f"<div>Welcome back</div>{MENU}<h1>Title</h1><div>{BODY.partition('</h1>')[2]}</div>"
        "<div>Made by someone</div>"
    ),
    "all_in_a_form": f"<form><nav>{MENU}</nav><div>{BODY}</div></form>",
    "misleading_names": (
        f'<body class="sidebar"><div class="content-sidebar-wrap"><main class="ads">'
        f'<div class="post tag-social has-comments">{BODY}</div></main><aside>Side</aside></div>'
    ),
    "unclosed": f"<head><title>T</title><body><article><h1>Title<p><b>{ONE}<br><p>Short.<p>{TWO}",
    "unseen": (
        '<style>p{}</style><script>let a = "</p><p>no";</script><!-- <p>no</p> -->'
        f"<article>{BODY}"
        '<p hidden>no</p><p style="display: none">no</p><svg><text>no</text></svg></article>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_main_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}</html>") == TEXT
    assert extract_main_text(LAYOUTS[layout]) == TEXT


PARAGRAPHS = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
MISLEADING_LAYOUTS = {
    "named_wrapper": f'<div class="layout right-sidebar"><article><h2>Title</h2>{PARAGRAPHS}',
    "named_wrapper_and_footer": (
        f'<div class="layout right-sidebar"><article>{BODY}</article></div><footer><p>{OTHER}'
    ),
    "named_article": f'<article class="post comments-open">{BODY}</article><div><p>{OTHER}</div>',
    "heading_with_a_topic": f'<article><h1>Title</h1><p>{ONE}<h2 id="binary-search">Short.<p>{TWO}',
    "longer_comments": f"<div><h2>Title</h2>{PARAGRAPHS}</div><div>{f'<p>{OTHER}</p>' * 3}</div>",
    "boxed_comments": f"<div><h2>Title</h2>{PARAGRAPHS}</div>{f'<div><p>{OTHER}</p></div>' * 3}",
    "foreign_comments": f'<article>{BODY}<div class="kommentare"><p>{OTHER}</p></div></article>',
    "custom_inline_element": f"<article>{BODY.replace('Short', 'S<x-term>hor</x-term>t')}",
    **{
        f"section_{topic}": f'<article><h1>Title<p>{ONE}<section id="{topic}"><h2>Short.<p>{TWO}'
        for topic in ("related-work", "discussion", "side-effects")
    },
    **{
        f"advert_in_{tag}": "<article>"
        + BODY.replace(
            "<p>Short", f'<{tag} class="{css_class}">{OTHER}</{tag}><p>Short'
        )
        for tag, css_class in (("div", "werbung"), ("ins", "advert"))
    },
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_keeps_article_and_drops_ads_despite_misleading_names(layout):
    assert (
        extract_main_text(f"<html><body><nav>{MENU}</nav>{MISLEADING_LAYOUTS[layout]}")
        == TEXT
    )


def precision_and_recall(
    pages: list[tuple[str, str]], weights: Weights
) -> tuple[float, float]:
    predicted, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.splitlines()
        }
        for texts in (
            [extract_main_text(page, weights) for page, _ in pages],
            [text for _, text in pages],
        )
    )
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


@pytest.mark.parametrize("scrambled", [False, True])
def test_held_out_scores_meet_thresholds_and_drop_without_smoothing(scrambled):
    pages = layouts.generate_pages(layouts.HELD_OUT_TEMPLATES, 300, scrambled)
    smoothed = precision_and_recall(pages, Weights())
    assert smoothed[0] >= (0.93 if scrambled else 0.97) and smoothed[1] >= 0.99
    assert sum(precision_and_recall(pages, Weights(neighbors=0, proximity=0))) < sum(
        smoothed
    )


def test_default_weights_match_fitted_weights(spark):
    pages = spark.createDataFrame(
        layouts.generate_training_pages(), "html string, text string"
    )
    fitted = train_weights(pages, Weights(**dict.fromkeys(FEATURES, 0)))
    assert dataclasses.asdict(fitted) == pytest.approx(
        dataclasses.asdict(Weights()), abs=1
    )


def test_handles_html_entities_whitespace_and_inline_tags():
    page = "<article><p title='a > b'> a&amp;lt;&#x1F600;\n\t<i>b</i>c &nbsp;1 < 2 <ul><li>d<li>e"
    assert extract_main_text(page) == "a&lt;😀 bc 1 < 2\nd\ne"


def test_smoothing_keeps_link_between_paragraphs():
    page = f'<article><p>{ONE}</p><p><a href="/x">The full study</a></p><p>{TWO}</p></article>'
    assert extract_main_text(page) == f"{ONE}\nThe full study\n{TWO}"
    assert extract_main_text(page, Weights(neighbors=0, proximity=0)) == f"{ONE}\n{TWO}"


def test_page_without_article_returns_empty_text():
    assert (
        extract_main_text(
            f"<nav>{MENU}</nav><article></article><footer>{OTHER}</footer>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>", "<a ", '<a b="', "<!--", "</i>", "&#99", "9"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    assert extract_main_text(f"<article><p>Kept.</p>&#{piece * 30_000}").startswith(
        "Kept."
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("< > / p a li svg br h1 article = \" ' & # x !--".split()))
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_source_set(gains, edges):
    def objective(subset: tuple[int, ...]) -> int:
        cut_weight = sum(
            weight for a, b, weight in edges if (a in subset) != (b in subset)
        )
        return sum(gains[node] for node in subset) - cut_weight

    subsets = [
        subset for size in range(8) for subset in itertools.combinations(range(7), size)
    ]
    assert min_cut_source_set(gains, edges) == set(max(subsets, key=objective))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    lines = [random_text(12, n) for n in range(5_000)]
    pages = [None, "", "plain text", BODY, BODY, "<article><p>" + "<p>".join(lines)]
    df = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in pages], "html string")
    )
    texts = [row[0] for row in df.select(main_text("html")).collect()]
    assert texts == ["", "", "plain text", TEXT, TEXT, "\n".join(lines)]


def reading_list(number: int) -> tuple[str, str]:
    """Return (html, text) for a link-heavy article the default weights misclassify as a menu."""
    intro = random_text(30 + number % 20, number)
    items = [
        [random_text(2, f"{number} {line} {n}") for n in range(3)] for line in range(4)
    ]
    links_html = "".join(
        "<p>" + " ".join(f"<a>{link}</a>" for link in item) for item in items
    )
    page = f"<nav>{MENU}</nav><article><h1>Title</h1><p>{intro}{links_html}</article><div>{OTHER}</div>"
    return page, "\n".join(["Title", intro, *map(" ".join, items)])


def test_training_learns_new_layout_without_regressing_known_layouts(spark):
    known = [(page, TEXT) for page in LAYOUTS.values()]
    examples = [*known, *map(reading_list, range(20))]
    weights = train_weights(spark.createDataFrame(examples, "html string, text string"))
    held_out = list(map(reading_list, range(20, 60)))
    assert not any(extract_main_text(page) == text for page, text in held_out)
    assert all(
        extract_main_text(page, weights) == text for page, text in held_out + known
    )


def test_training_handles_edge_case_rows(spark):
    def train(rows):
        df = spark.createDataFrame(rows, "html string, text string")
        return train_weights(with_conflicting_columns(df))

    lines = [random_text(12, n) for n in range(5_000)]
    examples = [reading_list(0)] * 2 + [
        ("<p>".join(lines), "\n".join(lines)),
        (MENU, ""),
    ]
    assert train([]) == Weights()
    assert train([*examples, (None, TEXT), ("", ""), (BODY, None)]) == train(examples)
    assert train(examples).advert_label == Weights().advert_label
