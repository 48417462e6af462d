"""Support vector machines that share their passes over the rows."""

import numpy as np
import pytest

from quarry.ml import vector_machines as vm
from quarry.plans import training


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 3))
    y = (x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + rng.normal(0, 0.4, 1500) > 0).astype(int)
    return x, y, np.arange(1500) % 3


def stored(spark, x, y, part):
    rows = [(int(p), int(c), v.tolist()) for p, c, v in zip(part, y, x)]
    return vm.stored_rows(spark.createDataFrame(rows, "part int, label int, features array<double>"))


def rounded_loss(weights, x, y, c):
    """The loss that machines minimise, and its gradient."""
    sign, own = np.where(y == 1, 1, -1), np.append(weights[:-1], 0)
    short = 1 - sign * (x @ weights)
    slope = np.clip((short + vm.CORNER) / (2 * vm.CORNER), 0, 1)
    loss = np.where(short > vm.CORNER, short, slope ** 2 * vm.CORNER).mean() + own @ own / (2 * c * len(y))
    return loss, own / (c * len(y)) - x.T @ (slope * sign) / len(y)


def test_losses_are_the_least(spark, cases):
    x, y, part = cases
    machines = [(c, held) for c in (0.01, 1.0, 100.0) for held in (0, 2)]
    found = vm.fit_machines(stored(spark, x, y, part), machines)
    x = np.hstack([x, np.ones((len(x), 1))])
    for (c, held), weights in zip(machines, found.T):
        own, least = part != held, np.zeros(4)
        for _ in range(5000):
            least = least - 0.1 * rounded_loss(least, x[own], y[own], c)[1]
        assert abs(rounded_loss(weights, x[own], y[own], c)[0] - rounded_loss(least, x[own], y[own], c)[0]) < 1e-5


def test_bad_labels_are_refused(spark):
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        vm.fit_machines(stored(spark, np.ones((4, 2)), [0, 1, 2, 1], [0, 0, 1, 1]), [(1.0, 1)])


def test_searches_fit_all_settings_in_shared_passes(spark, small_dir, monkeypatch):
    passes, losses = [], vm.losses
    monkeypatch.setattr(vm, "losses", lambda *given: passes.append(1) or losses(*given))
    assert training.svm_grid_search(spark, small_dir).count() == 10
    assert len(passes) <= 200  # for 100 fits
