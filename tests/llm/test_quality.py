from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_df,
    plan_of,
    prose,
)
from tickloom.llm import byte_network
from tickloom.llm.byte_network import ByteNetwork
from tickloom.llm.quality import drop_low_quality, fit_quality_classifier, score_quality


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def junk(random: Random, count: int) -> str:
    """Generate synthetic low-quality text by corrupting random prose."""
    return prose(random, count).replace(" ", "$$$ ")


@pytest.fixture
def opinionated() -> ByteNetwork:
    network = ByteNetwork.untrained()
    network.weights["output"][:] = np.random.default_rng(0).normal(size=32) / 3
    return network


@pytest.fixture(scope="module")
def trained(spark) -> ByteNetwork:
    rng = Random(12)
    docs = [
        (doc_id, (prose if doc_id % 2 else junk)(rng, rng.randint(3, 90)))
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_classifier(
        make_documents_df(spark, [*docs, docs[4], (None, "a"), (3, None)]),
        make_labels_df(spark, labels),
    )


def test_detects_repetition_across_chunk_boundaries(opinionated, monkeypatch):
    texts = pa.array([" ".join(prose(Random(seed), 4) * 3 for seed in range(100))])
    unchunked_scores = opinionated.probabilities(texts)
    monkeypatch.setattr(byte_network, "_CELLS_AT_ONCE", 1)
    np.testing.assert_allclose(
        opinionated.probabilities(texts), unchunked_scores, rtol=1e-6
    )


def test_gradients_match_finite_differences(opinionated):
    texts = pa.array([prose(Random(13), 60), "", "again and " * 9])
    labels = np.array([1, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - opinionated.probabilities(texts))).mean()

    for name, gradient in opinionated.gradients(texts, labels).items():
        loss_before = compute_loss()
        grad_norm = np.linalg.norm(gradient)
        opinionated.weights[name] += 1e-3 * gradient / grad_norm
        assert (compute_loss() - loss_before) / 1e-3 == pytest.approx(
            grad_norm, rel=0.03
        ), name


def test_score_uses_full_text_and_is_independent_of_batch(opinionated):
    rng = Random(14)
    long_text = prose(rng, 9000)
    texts = [
        "",
        "x" * 64,
        "x" * 64,
        long_text,
        long_text + "\x01\x02",
        *(prose(rng, count) for count in range(20)),
    ]
    batch_scores = opinionated.probabilities(pa.array(texts))
    np.testing.assert_allclose(
        batch_scores,
        [opinionated.probabilities(pa.array([text]))[0] for text in texts],
        rtol=1e-5,
    )
    assert batch_scores[3] != batch_scores[4]


def test_drops_low_quality_unseen_documents(spark, trained):
    rng = Random(15)
    good_docs = [
        (1, prose(rng, 10)),
        (None, prose(rng, 300_000)),
        (2, "an ble ch"),
        (2, "an ble ch"),
    ]
    bad_docs = [(1, junk(rng, 10)), (3, f"{prose(rng, 30)} {junk(rng, 3000)}")]
    filtered_df = drop_low_quality(
        make_documents_df(spark, good_docs + bad_docs), trained
    )
    assert collect_row_counts(filtered_df, "doc_id", "score") == {
        (1, "extra"): 1,
        (None, "extra"): 1,
        (2, "extra"): 2,
    }


def test_null_and_empty_texts_get_same_score(spark, trained):
    scored_df = score_quality(
        make_documents_df(spark, [(1, None), (None, "")]), trained
    )
    ((score,),) = collect_row_counts(scored_df, "score")
    assert 0 <= score <= 1
    assert (
        plan_of(scored_df.selectExpr("score", "score > 0.7")).count("ArrowEvalPython")
        == 1
    )
    assert score_quality(make_documents_df(spark, []), trained).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.99), ([(1, 1)], 0.99), ([(1, 0)], 0.01)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    network = fit_quality_classifier(
        make_documents_df(spark, [(1, "a")]), make_labels_df(spark, labels)
    )
    assert network.probabilities(pa.array(["b", ""])) == pytest.approx([score, score])
