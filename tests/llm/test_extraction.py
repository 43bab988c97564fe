from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_row_counts, make_df, prose
from tickloom.llm.block_network import BlockNetwork
from tickloom.llm.extraction import extract_text, fit_extractor
from tickloom.llm.html_blocks import text_blocks

TRAINING_LAYOUT = "<nav>{menu}</nav><div class=ad>{short}</div><article>{article}</article><footer>{short}</footer>"
UNSEEN_LAYOUTS = {
    "furniture inside the article": (
        "<header>{short}{menu}</header><div id=cookieNotice>{short}</div><main><article>{article}"
        "<div class=share-bar>{menu}</div><section id=comments><article><p>{long}</p></article><p>{long}</p></section>"
        "<form><p>{short}</p></form></article><aside><p>{long}</p></aside></main><div>{short}</div>"
    ),
    "only the furniture named": (
        "<div class=menu>{menu}</div><div class=wrap><div class=text>{article}</div>"
        "<div class=sidebar><p>{long}</p></div></div><div class=footer>{short}</div>"
    ),
    "all inside a form": f"<form id=page><div class=sidebar-left>{TRAINING_LAYOUT}</div></form>",
    "article filed under topics": TRAINING_LAYOUT.replace(
        "<article>", "<article class='post category-social tag-ads'>"
    ),
    "nothing named": "<div>{menu}</div><div>{short}</div><div>{article}</div><div>{short}</div>",
}


def page_in(
    layout: str, random: Random, paragraphs: int | None = None
) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    paragraphs = paragraphs or random.randint(3, 9)
    lines = [
        prose(random, 6),
        *(prose(random, random.randint(5, 90)) for _ in range(paragraphs)),
    ]
    html = layout.format(
        menu="<ul>"
        + "".join(f"<li><a href=/>{prose(random, 1)}</a>" for _ in range(5))
        + "</ul>",
        article=f"<h1>{lines[0]}</h1>"
        + "".join(f"<p>{line}</p>" for line in lines[1:]),
        short=prose(random, 7),
        long=prose(random, 50),
    )
    return html, "\n".join(lines)


def pages_of(spark, rows):
    return make_df(spark, rows, html=pa.string(), wanted=pa.string())


@pytest.fixture(scope="module")
def network(spark) -> BlockNetwork:
    random = Random(16)
    return fit_extractor(
        pages_of(
            spark,
            [
                *(page_in(TRAINING_LAYOUT, random) for _ in range(200)),
                (None, ""),
                ("<p>", ""),
            ],
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<title>t</title><style>p{}</style><script>'</p>'</script><!-- c -->a", ["a"]),
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;&#233;&lt;p&gt; <p>d<br>e",
            ["a bc &é<p>", "d", "e"],
        ),
        ("<div>a<p>b</div>c</span>d", ["a", "b", "cd"]),
        (
            "a<span hidden>b<i>c</i></span><div style='display: none'><p>d</div>e<![odd]>",
            ["a", "e"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p hidden>a<p>b<span hidden>c<p>d", ["b", "d"]),
        ("<ul><li hidden>a<ul><li>b</ul><p>c<li>d</ul>", ["d"]),
        ("<table><tr hidden><td>a<td>b<tr><td>c</table>", ["c"]),
        ("<p>a<noscript><p>b</p></noscript><button><div>c</div></button>d", ["ad"]),
    ],
    ids=range(9),
)
def test_parses_visible_text_blocks(html, texts):
    assert [block.text for block in text_blocks(html)] == texts


def test_boilerplate_flag_is_scoped_to_its_element():
    html = "<form><main class=has-sidebar><p class=ad>a<p>b<ul><li class=promo>c<li>d</ul></main>e</form>"
    assert [block.in_furniture for block in text_blocks(html)] == [
        True,
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "html",
    ["<ul><li class=promo><p>a<li>b</ul>", "<table><tr class=ad><td><p>a<tr><td>b"],
)
def test_sibling_tag_implicitly_closes_open_elements(html):
    assert [block.in_furniture for block in text_blocks(html)] == [True, False]


@pytest.mark.parametrize(
    ("html", "marks"),
    [
        (
            "<form><nav>a</nav><article>b<form>c</form></article></form>",
            [True, False, True],
        ),
        ("<nav>a</nav><aside>b<article>c</article></aside>", [True, True, True]),
        ("<nav class=main-menu><p>a<p>b</nav>", [True, True]),
    ],
)
def test_boilerplate_flag_is_cleared_only_for_page_wrapper_containing_article(
    html, marks
):
    assert [block.in_furniture for block in text_blocks(html)] == marks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/!-[&#;" =a', "p", "div", "script", "class", "hidden", "br"]
        )
    ).map("".join)
)
def test_parses_arbitrary_markup(html):
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in text_blocks(html)
    )


def test_gradients_match_finite_differences_and_context_is_bidirectional():
    random = np.random.default_rng(0)
    network = BlockNetwork.untrained(5)
    network.weights["output"][:] = random.normal(size=len(network.weights["output"]))
    features = random.standard_normal((9, 5))
    bounds = np.array([0, 3, 3, 8, 9])
    labels = random.integers(2, size=9)

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.probabilities(features, bounds))
        ).mean()

    for name, gradient in network.gradients(features, bounds, labels).items():
        baseline = compute_loss()
        gradient_norm = np.linalg.norm(gradient)
        network.weights[name] += 2e-3 * gradient / gradient_norm
        assert (compute_loss() - baseline) / 2e-3 == pytest.approx(
            gradient_norm, rel=0.03
        ), name

    baseline = network.probabilities(features, bounds)
    features[5] += 1
    assert np.flatnonzero(
        network.probabilities(features, bounds) != baseline
    ).tolist() == [3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    "layout", [TRAINING_LAYOUT, *UNSEEN_LAYOUTS.values()], ids=["seen", *UNSEEN_LAYOUTS]
)
def test_extracts_main_text_from_held_out_pages(spark, network, layout):
    random = Random(17)
    extracted_df = extract_text(
        pages_of(spark, [page_in(layout, random) for _ in range(100)]), network
    )
    assert collect_row_counts(extracted_df, "text = wanted")[True,] >= (
        100 if layout == TRAINING_LAYOUT else 95
    )


def test_handles_null_empty_and_long_pages(spark, network):
    long_page = page_in(TRAINING_LAYOUT, Random(18), paragraphs=3000)
    rows = [(None, ""), ("", ""), ("<nav>menu</nav>", ""), long_page, long_page]
    pages_df = pages_of(
        spark, [(html, "replaced") for html, _ in rows]
    ).withColumnRenamed("wanted", "text")
    assert collect_row_counts(
        extract_text(pages_df, network), "html", "text"
    ) == Counter(rows)


def test_empty_table(spark):
    untrained_network = fit_extractor(pages_of(spark, []))
    assert extract_text(pages_of(spark, []), untrained_network).isEmpty()
    assert collect_row_counts(
        extract_text(pages_of(spark, [("<p>a<p>b", "")]), untrained_network), "text"
    ) == {("a\nb",): 1}
