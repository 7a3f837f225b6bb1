"""Test text features, boosted trees and quality scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.boosting import fit_forest
from ordermill.llm.quality import (
    fit_quality_model,
    compute_text_features,
    with_quality_score,
)
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    per_class_accuracy,
    make_documents,
    labels,
    generate_text,
    table,
)


def predict_log_odds(forest, row):
    """Compute the log odds for one row by traversing each tree node by node."""
    total = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        total += leaves[node - len(features)]
    return total


def test_text_features_match_hand_computed_values():
    features = compute_text_features(pa.array([None, "Go go 42!\nend.\nend.", ""]))
    assert not any(column[0] or column[2] for column in features.values())
    expected = {
        "words": 5,
        "upper_case_share": 1 / 19,
        "digit_share": 2 / 19,
        "mean_word_length": 3,
        "distinct_word_share": 3 / 5,
        "stutter_share": 2 / 5,
        "distinct_line_share": 2 / 3,
        "closed_line_share": 2 / 3,
    }
    assert {name: features[name][1] for name in expected} == expected


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    true_labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    forest = fit_forest(features[:3000], 1.0 * true_labels[:3000])
    predicted = forest.predict(features[3000:])
    assert ((predicted > 0.5) == true_labels[3000:]).mean() > 0.97
    expected_log_odds = np.array(
        [predict_log_odds(forest, row) for row in features[3000:3050]]
    )
    assert predicted[:50] == pytest.approx(1 / (1 + np.exp(-expected_log_odds)))


def test_scores_edge_cases_and_does_not_truncate_long_text(spark):
    rng = random.Random(0)

    def make_text(is_good, word_count):
        return (
            generate_text(rng, word_count)
            if is_good
            else generate_text(rng, word_count).replace(" ", " | ")
        )

    rows = [(i, make_text(i % 2, rng.randint(20, 200))) for i in range(200)]
    bad_suffix_row = (300, f"{make_text(True, 50_000)} {make_text(False, 200_000)}")
    input_df = make_documents(spark, [*rows, bad_suffix_row, *EDGE_CASE_ROWS])
    labels_df = labels(
        spark, [*((i, i % 2) for i in range(150)), (9002, None), (None, 1)]
    )
    scores = values(
        with_quality_score(input_df, fit_quality_model(input_df, labels_df, 100)),
        "doc_id",
        "score",
    )
    assert len(scores) == input_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert [round(dict(scores)[i]) for i in [*range(200), 300]] == [0, 1] * 100 + [0]
    assert dict(scores)[9001] == dict(scores)[9002]


def test_score_defaults_to_one_half_without_labels(spark):
    forest = fit_quality_model(make_documents(spark, []), labels(spark, []))
    assert values(with_quality_score(make_documents(spark, []), forest)) == []
    assert values(
        with_quality_score(make_documents(spark, [(1, "text")]), forest), "score"
    ) == [0.5]


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    true_labels = dict(table(larger_sample_dir, "labels", "doc_id", "quality"))
    assert (
        min(
            per_class_accuracy(
                queries.quality_scores(spark, larger_sample_dir), true_labels
            )
        )
        >= 0.9
    )
