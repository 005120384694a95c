"""Training and inference for a 1D CNN: convolution, max pooling, a dense layer and one output."""

from typing import NamedTuple

import numpy as np

KERNEL, FILTERS, POOL, HIDDEN = 3, 32, 2, 64

# Adam's decay rates for the first and second moments, and its guard against division by zero.
_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-7
# The moment estimates of an inactive unit decay into subnormal numbers, which are slow to compute
# with. Values far too small to affect any weight are therefore periodically flushed to zero.
_NEGLIGIBLE, _ZEROING_STEPS = 1e-200, 512
_SCORING_BATCH_SIZE = 256


def layer_shapes(n_inputs: int) -> dict[str, tuple[int, int]]:
    """Return each layer's matrix shape. Row 0 holds the biases, row i + 1 the weights from unit i."""
    pooled_steps = (n_inputs - KERNEL + 1) // POOL
    if pooled_steps < 1:
        raise ValueError(f"The network needs at least {KERNEL + POOL - 1} inputs")
    return {
        "conv": (KERNEL + 1, FILTERS),
        "hidden": (pooled_steps * FILTERS + 1, HIDDEN),
        "output": (HIDDEN + 1, 1),
    }


def zero_weights(n_inputs: int) -> np.ndarray:
    """Return a flat, zero-filled weight vector for the network."""
    return np.zeros(
        sum(rows * units for rows, units in layer_shapes(n_inputs).values())
    )


def unflatten_weights(weights: np.ndarray, n_inputs: int) -> dict[str, np.ndarray]:
    """Return each layer's matrix as a view of the flat weight vector."""
    layers, start = {}, 0
    for name, (rows, units) in layer_shapes(n_inputs).items():
        layers[name] = weights[start : start + rows * units].reshape(rows, units)
        start += rows * units
    return layers


def glorot_weights(n_inputs: int, seed: int) -> np.ndarray:
    """Return Glorot uniform initial weights with zero biases."""
    rng = np.random.default_rng(seed)
    weights = zero_weights(n_inputs)
    for name, layer in unflatten_weights(weights, n_inputs).items():
        fan_in, fan_out = layer[1:].shape
        limit = np.sqrt(6 / (fan_in + fan_out * (KERNEL if name == "conv" else 1)))
        layer[1:] = rng.uniform(-limit, limit, layer[1:].shape)
    return weights


class _Activations(NamedTuple):
    windows: np.ndarray
    filtered: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    output: np.ndarray


def _forward(weights: np.ndarray, inputs: np.ndarray) -> _Activations:
    """Run the forward pass.

    `windows` and `filtered` are indexed by position in the pooling window, then by row and pooled
    step.
    """
    conv, dense, output_layer = unflatten_weights(weights, inputs.shape[1]).values()
    starts = np.arange((len(dense) - 1) // FILTERS * POOL)
    windows = inputs.take(starts[:, None] + np.arange(KERNEL), axis=1)
    windows = windows.reshape(-1, POOL, KERNEL).swapaxes(0, 1)
    filtered = windows @ conv[1:]
    pooled = np.maximum(filtered.max(axis=0) + conv[0], 0).reshape(len(inputs), -1)
    hidden = np.maximum(pooled @ dense[1:] + dense[0], 0)
    output = (hidden * output_layer[1:, 0]).sum(axis=1) + output_layer[0, 0]
    return _Activations(windows, filtered, pooled, hidden, output)


def predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return predictions. Chunks are padded to a fixed size so equal rows give bit-identical results."""
    n_chunks = len(inputs) // _SCORING_BATCH_SIZE + 1
    padded = np.pad(inputs, ((0, n_chunks * _SCORING_BATCH_SIZE - len(inputs)), (0, 0)))
    with np.errstate(invalid="ignore", over="ignore"):
        outputs = [
            _forward(weights, chunk).output for chunk in np.split(padded, n_chunks)
        ]
    return np.concatenate(outputs)[: len(inputs)]


def gradient(weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the batch's mean squared error, in the same layout as `weights`."""
    _, dense, output_layer = unflatten_weights(weights, inputs.shape[1]).values()
    activations = _forward(weights, inputs)
    d_output = 2 * (activations.output - labels)[:, None] / len(labels)
    d_hidden = d_output * output_layer[1:, 0] * (activations.hidden > 0)
    d_pooled = ((d_hidden @ dense[1:].T) * (activations.pooled > 0)).reshape(
        -1, FILTERS
    )
    d_first = d_pooled * (activations.filtered[0] >= activations.filtered[1])
    grads = (
        d_pooled.sum(axis=0),
        activations.windows[0].T @ d_first
        + activations.windows[1].T @ (d_pooled - d_first),
        d_hidden.sum(axis=0),
        activations.pooled.T @ d_hidden,
        d_output.sum(axis=0),
        activations.hidden.T @ d_output,
    )
    return np.concatenate(grads, axis=None)


def run_adam_epoch(
    state: np.ndarray,
    steps_done: int,
    rows: np.ndarray,
    batch_size: int,
    learning_rate: float,
) -> np.ndarray:
    """Run one epoch of Adam over `rows`, which holds the inputs followed by a label column.

    The three rows of `state` are the weights and the first and second moment estimates.
    """
    state = state.copy()
    weights, first_moment, second_moment = state
    for step, start in enumerate(range(0, len(rows), batch_size), steps_done + 1):
        if step % _ZEROING_STEPS == 0:
            state[1:][np.abs(state[1:]) < _NEGLIGIBLE] = 0
        batch = rows[start : start + batch_size]
        grad = gradient(weights, batch[:, :-1], batch[:, -1])
        first_moment += (1 - _DECAY) * (grad - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
        step_size = (
            learning_rate * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    return state
