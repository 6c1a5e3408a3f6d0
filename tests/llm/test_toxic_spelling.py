"""The decoder of disguised words against a search over all its paths."""

import time
from itertools import product

import numpy as np
import pytest

from loopsense.llm import toxicity


@pytest.fixture(scope="module")
def model():
    # Made-up letter statistics.
    return np.log(np.random.default_rng(6).dirichlet(np.ones(27), (27, 27)))


def _likeliest(token, model):
    """The best score of any reading of a token, and its text."""
    options = [toxicity._options(c, b) for b, c in zip(["", *token], token)]
    best = (-np.inf, "")
    for path in product(*options):
        score, a, b = 0.0, 0, 0
        for letter, cost in path:
            score += cost
            if letter:
                code = ord(letter) - 96 if letter in toxicity._LETTERS else 0
                score += model[a, b, code] if code else 0.0
                a, b = b, code
        best = max(best, (score + model[a, b, 0], "".join(letter for letter, _ in path)))
    return best[1]


@pytest.mark.parametrize("token", ["1d10t", "s.t.u.p", "l0sssser", "a$$", "k*ck", "5|1", "ééa1", "aaa", "0", "word"])
def test_restored_word_is_the_likeliest_of_all_paths(model, token):
    assert toxicity.restore(token, model) == _likeliest(token, model)


def test_time_grows_with_the_length_of_a_token(model):
    seconds = []
    for n in (20_000, 80_000):
        start = time.perf_counter()
        assert len(toxicity.restore("ab1c" * (n // 4), model)) > n // 2
        assert toxicity.restore_apart("ab1c" * (n // 40), model, {"a": -1.0}, {"", "a"})
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 10 * seconds[0]
