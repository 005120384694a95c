import numpy as np
import pytest

from traitmill.llm.solvers import minimize_with_lower_bounds


@pytest.mark.parametrize("seed", range(10))
def test_converges_to_known_optimum_with_active_lower_bounds(seed):
    rng = np.random.default_rng(seed)
    design_matrix = (
        rng.normal(size=(200, 40)) + rng.normal(size=(200, 1))
    ) * np.geomspace(1, 50, 40)
    hessian = design_matrix.T @ design_matrix
    is_active = rng.random(40) < 0.5
    optimum = np.where(is_active, 0, 1 + rng.random(40))
    lagrange_multipliers = is_active * 10.0

    def loss_and_gradient(x):
        delta = x - optimum
        return (
            delta @ hessian @ delta / 2 + lagrange_multipliers @ delta,
            hessian @ delta + lagrange_multipliers,
        )

    solution = minimize_with_lower_bounds(
        loss_and_gradient, np.ones(40), np.zeros(40), hessian.diagonal()
    )
    assert solution.min() >= 0 and solution == pytest.approx(optimum, abs=1e-3)


def test_optimal_initial_point_is_unchanged():
    def loss_and_gradient(x):
        return x.sum(), np.ones(3)

    assert (
        minimize_with_lower_bounds(
            loss_and_gradient, np.zeros(3), np.zeros(3), np.ones(3)
        ).tolist()
        == [0] * 3
    )
