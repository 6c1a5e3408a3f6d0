"""The small logistic regression on points whose classes lie far apart."""

import numpy as np
import pytest

from loopsense.llm.logistic import fit_logistic, probability


@pytest.mark.parametrize("number", [1, 100, 50_000])
def test_curve_tells_classes_apart_that_lie_apart(number):
    x, label = np.array([0.0, 10, 12, 20]), np.array([0.0, 0, 1, 1])
    weight = number * np.array([9.0, 9, 1, 1])
    intercept, slope = fit_logistic(x[:, None], label, weight)
    p = probability(intercept + slope * x)
    assert (np.diff(p) >= 0).all() and p[1] < 0.3 and p[2] > 0.7
    # At the best fit no direction leads further up.
    rest = weight * (label - p)
    assert [rest.sum() - 1e-6 * intercept, rest @ x - 1e-2 * slope] == pytest.approx([0, 0], abs=1e-4)
