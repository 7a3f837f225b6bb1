"""Test the voters, label model and toxicity classifier. All abusive text is synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.label_model import fit_label_model
from ordermill.llm.sparse_fit import SparseSample, fit_logistic
from ordermill.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity_score
from ordermill.llm.voters import STANDARD_VOTERS, Terms
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    per_class_accuracy,
    make_documents,
    labels,
    generate_text,
    table,
)


def make_corpus(toxic_words, count=500):
    """Generate (id, text) rows where every fifth text contains three of ``toxic_words``."""
    rng = random.Random(0)
    return [
        (
            i,
            " ".join(
                [
                    generate_text(rng, 40),
                    *rng.sample(toxic_words, 3 if i % 5 == 0 else 0),
                ]
            ),
        )
        for i in range(count)
    ]


def test_voters_ignore_case_punctuation_and_suffixes():
    texts = pa.array(["“IDIOTS”, so stupid", "Shut up", "thanks, trashcan", "", None])
    fired = [
        [voter.name for voter, vote in zip(STANDARD_VOTERS, row, strict=True) if vote]
        for row in Terms(texts).votes(STANDARD_VOTERS)
    ]
    assert fired[0] == ["name_calling", "belittling", "piled_abuse"]
    assert fired[1:] == [["dismissal"], ["courtesy"], [], []]


def test_repeated_stem_matches_only_if_frequent_relative_to_text_length():
    texts = pa.array(
        ["grumbled", "grumbled grumbling", "grumbled grumbling " + "and " * 500]
    )
    text_indices, term_indices = Terms(texts).find(["grumb*", "grumb+"])
    assert list(zip(text_indices, term_indices, strict=True)) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
    ]


def test_label_model_estimates_precision_and_discounts_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    rates = np.where(
        true_labels[:, None], [0.9, 0.8, 0.7, 0.8, 0.6], [0.02, 0.05, 0.05, 0.1, 0.3]
    )
    independent_votes = (rng.random(rates.shape) < rates).astype(int)
    votes = independent_votes[:, [0, 1, 2, 3, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    assert model.precisions() == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations()[4, 5] > 0.5 > 0.01 > model.correlations()[0, 1]
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.05
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.96


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 6)) < 0.2
    targets = 1 / (1 + np.exp(1 - features @ [3, -2, 1, 0, 0, 0]))
    intercept, weights = fit_logistic(
        SparseSample(targets, *np.nonzero(features), 6), l1=0.3, l2=1e-6
    )
    assert [intercept, *weights] == pytest.approx([-1, 3, -2, 1, 0, 0, 0], abs=0.03)
    assert not weights[3:].any()


def test_weak_supervision_learns_toxic_and_cooccurring_words_without_labels(spark):
    rows = make_corpus(["idiot", "stupid", "trash", "moron", "grumblewort"])
    model = fit_toxicity_model(make_documents(spark, rows), labels(spark, []))
    scores = model.score(pa.array([text for _, text in rows]))
    assert np.flatnonzero(scores >= 0.3).tolist() == list(range(0, 500, 5))
    cooccurring_score, neutral_score = model.score(
        pa.array(["do ba grumblewort", "do ba fen"])
    )
    assert cooccurring_score > 10 * neutral_score


@pytest.mark.usefixtures("as_at_scale")
def test_learns_unknown_toxic_words_from_labels_and_scores_edge_cases(spark):
    rows = make_corpus(["snarkle", "wubbish", "grumblewort", "plonkët", "yarble"])
    duplicates = [(i, rows[0][1]) for i in range(1000, 1250)]
    label_rows = [(i, int(i % 5 == 0)) for i in range(250)] + [
        (i, 1) for i, _ in duplicates
    ]
    long_clean_text = generate_text(random.Random(1), 200_000)
    long_rows = [(2001, long_clean_text), (2000, f"{long_clean_text} Snarkle, YARBLE!")]
    input_df = make_documents(spark, [*rows, *duplicates, *long_rows, *EDGE_CASE_ROWS])
    model = fit_toxicity_model(
        input_df, labels(spark, [*label_rows, (9001, 0), (9002, None), (None, 1)])
    )

    scores = values(with_toxicity_score(input_df, model), "doc_id", "score")
    toxic_ids = {*range(0, 500, 5), *range(1000, 1250), 2000}
    assert len(scores) == input_df.count()
    assert {doc_id for doc_id, score in scores if score >= 0.3} == toxic_ids
    assert 0 < dict(scores)[9001] == dict(scores)[9002]
    filtered_df = drop_toxic(input_df, model, 0.3)
    assert (filtered_df.columns, filtered_df.count()) == (
        input_df.columns,
        len(scores) - len(toxic_ids),
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity_model(make_documents(spark, []), labels(spark, []))
    assert values(with_toxicity_score(make_documents(spark, []), model)) == []
    assert model.score(pa.array(["anything"]))[0] < 0.3


def test_held_out_accuracy_on_sample_data(spark, largest_sample_dir):
    scored_df = queries.toxicity_scores(spark, largest_sample_dir)
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 4 == 2)
        for r in scored_df.collect()
    )
    recall, specificity = per_class_accuracy(
        scored_df, dict(table(largest_sample_dir, "labels", "doc_id", "toxic"))
    )
    assert recall >= 0.9 and specificity >= 0.99
