"""Tests for boosted trees and isotonic calibration."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pith.llm.boosting import BoostedTrees, Calibration
from tests.helpers import frame


def test_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(0).random((1500, 3))
    labels = 1.0 * ((features[:, 0] > 0.3) != (features[:, 1] > 0.6))
    model = BoostedTrees.fit(features[:1000], labels[:1000])
    test_features = features[1000:]
    assert ((model.margins(test_features) > 0) == labels[1000:]).mean() > 0.97
    df = frame(spark, test_features.tolist(), "a double, b double, c double")
    sql_margins = [row[0] for row in df.selectExpr(model.sql("abc")).collect()]
    assert sql_margins == pytest.approx(model.margins(test_features))


@given(st.lists(st.booleans(), min_size=1, max_size=12))
def test_calibration_matches_isotonic_regression(labels):
    n, values = len(labels), np.array(labels, float)
    expected = [
        max(
            min(values[start : end + 1].mean() for end in range(i, n))
            for start in range(i + 1)
        )
        for i in range(n)
    ]
    assert Calibration.fit(np.arange(n), values).apply(np.arange(n)) == pytest.approx(
        expected
    )


def test_threshold_inverts_calibration():
    calibration = Calibration.fit(np.array([0.0, 1, 1, 3]), np.array([0.0, 0, 1, 1]))
    assert [calibration.threshold(p) for p in (0, 0.25, 0.75, 1.5)] == [
        -np.inf,
        0.5,
        2,
        np.inf,
    ]
