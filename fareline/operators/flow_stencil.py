"""Stencil kernels for minimum-cost flow on a grid, run on each tile between halo exchanges.

A field holds one value per cell. An edge field stacks two fields, for the eastward and northward edges. Both solvers
use primal-dual iterations (Chambolle and Pock, 2011), in which information propagates one cell per step.
"""

import numpy as np

# Convergence requires the product of the primal and dual step sizes to be below 1/8.
_STEP_SIZE = 0.35


def optimise_circulation(
    base_flow: np.ndarray,
    circulation: np.ndarray,
    dual: np.ndarray,
    scale: float,
    num_steps: int,
) -> np.ndarray:
    """Reduce the cost of ``base_flow`` by adding a ``circulation`` around each cell corner, and return an integer flow.

    A circulation preserves each cell's net outflow, so any rounding of it gives a feasible flow. NaN in ``circulation``
    masks out a corner. ``circulation`` and ``dual`` are updated in place, and ``scale`` is a typical flow magnitude.
    """
    primal_step = np.where(np.isnan(circulation), 0.0, _STEP_SIZE * 0.3 * scale)
    np.nan_to_num(circulation, copy=False)
    for _ in range(num_steps):
        new_dual = np.clip(
            dual
            + _STEP_SIZE
            / (0.3 * scale)
            * (base_flow + _circulation_to_flow(circulation)),
            -1,
            1,
        )
        circulation -= primal_step * _discrete_curl(2 * new_dual - dual)
        dual[:] = new_dual
    return base_flow + _circulation_to_flow(np.rint(circulation))


def update_dual_prices(
    surplus: np.ndarray,
    price: np.ndarray,
    flow: np.ndarray,
    scale: float,
    num_steps: int,
) -> None:
    """Raise the dual ``price`` of cells whose ``surplus`` exceeds their net outflow, and lower it where it falls short.

    The ``flow`` along an edge grows once the price drop exceeds the unit edge cost. ``price`` and ``flow`` are updated
    in place, and ``scale`` is a typical surplus magnitude.
    """
    primal_step = _STEP_SIZE * 0.05 * scale
    for _ in range(num_steps):
        trial_flow = flow + primal_step * edge_differences(price)
        new_flow = trial_flow - np.clip(trial_flow, -primal_step, primal_step)
        price += (
            _STEP_SIZE**2 / primal_step * (surplus - net_outflow(2 * new_flow - flow))
        )
        flow[:] = new_flow


def enforce_lipschitz(price: np.ndarray, num_steps: int) -> np.ndarray:
    """Approximate ``price`` by a field that changes by at most 1 along any edge, if ``num_steps`` iterations suffice."""

    def lower_envelope(field: np.ndarray) -> np.ndarray:
        for _ in range(num_steps):
            padded = np.pad(field + 1, 1, "edge")
            for neighbour in (
                padded[:-2, 1:-1],
                padded[2:, 1:-1],
                padded[1:-1, :-2],
                padded[1:-1, 2:],
            ):
                np.minimum(field, neighbour, out=field)
        return field

    return (lower_envelope(price.copy()) - lower_envelope(-price)) / 2


def edge_differences(field: np.ndarray) -> np.ndarray:
    """Return the decrease in ``field`` along each edge (the negative discrete gradient)."""
    edges = np.zeros((2, *field.shape))
    edges[0, :-1] = field[:-1] - field[1:]
    edges[1, :, :-1] = field[:, :-1] - field[:, 1:]
    return edges


def net_outflow(edges: np.ndarray) -> np.ndarray:
    """Return each cell's outflow minus its inflow (the discrete divergence)."""
    field = edges[0] + edges[1]
    field[1:] -= edges[0, :-1]
    field[:, 1:] -= edges[1, :, :-1]
    return field


def _circulation_to_flow(circulation: np.ndarray) -> np.ndarray:
    """Convert the anticlockwise circulation around each cell's north-east corner to edge flows."""
    edges = np.stack([circulation, -circulation])
    edges[0, :, 1:] -= circulation[:, :-1]
    edges[1, 1:] += circulation[:-1]
    return edges


def _discrete_curl(edges: np.ndarray) -> np.ndarray:
    """Sum ``edges`` around each of the corner cycles used by :func:`_circulation_to_flow`."""
    field = edges[0] - edges[1]
    field[:, :-1] -= edges[0, :, 1:]
    field[:-1] += edges[1, 1:]
    return field
