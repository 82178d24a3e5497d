"""Robust orientation predicate: determine which side of an edge a point lies on, exactly for the stored coordinates.

The floating-point determinant has a known error bound and resolves nearly every case. Results within that bound are
recomputed with exact arithmetic, which in SQL uses a non-overlapping expansion of doubles (Shewchuk, 1997). The result
is exact for coordinates that are zero or between 1e-130 and 1e150 in magnitude.
"""

from fractions import Fraction

import numpy as np

_ERROR_BOUND = (3 + 16 * 2.0**-53) * 2.0**-53
# Veltkamp splitting constant: splits a double into high and low halves whose products are exact.
_SPLITTER = 2**27 + 1


def _exact_products(factors: list[tuple[str, str]]) -> str:
    """Return SQL for an array of doubles that sums exactly to the sum of the products of the factor pairs."""
    high = f"(whole * {_SPLITTER}D - (whole * {_SPLITTER}D - whole))"
    pairs = ", ".join(f"array({a}, {b})" for a, b in factors)
    halves = f"transform(array({pairs}), pair -> flatten(transform(pair, whole -> array({high}, whole - {high}))))"
    products = ", ".join(f"half[{i}] * half[{j}]" for i in (0, 1) for j in (2, 3))
    return f"flatten(transform({halves}, half -> array({products})))"


def _sign_of_sum(terms: str) -> str:
    """Return SQL for the exact sign of a sum. Rounding errors are retained, so the largest component gives the sign."""
    total = "(carry.total + part)"
    virtual_part = f"({total} - carry.total)"
    error = f"(carry.total - ({total} - {virtual_part})) + (part - {virtual_part})"
    expansion = f"""aggregate(
        parts,
        struct(term AS total, array(0D) AS errors),
        (carry, part) -> struct({total} AS total, array_append(carry.errors, {error}) AS errors),
        carry -> filter(array_append(carry.errors, carry.total), part -> part <> 0))"""
    return f"aggregate({terms}, array(0D), (parts, term) -> {expansion}, parts -> sign(try_element_at(parts, -1)))"


def orientation_sql(edge: str, x: str, y: str) -> str:
    """Return SQL giving 1 if a point is left of the ``x1, y1, x2, y2`` struct ``edge``, -1 if right, 0 if collinear."""
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    left = f"(({x2} - {x1}) * ({y} - {y1}))"
    right = f"(({y2} - {y1}) * ({x} - {x1}))"
    reliable = f"abs({left} - {right}) >= {_ERROR_BOUND}D * (abs({left}) + abs({right})) OR {x} = {x2} AND {y} = {y2}"
    terms = _exact_products(
        [(x1, y2), (x2, y), (x, y1), (f"-{x1}", y), (f"-{x2}", y1), (f"-{x}", y2)]
    )
    return f"coalesce(try_cast(if({reliable}, sign({left} - {right}), {_sign_of_sum(terms)}) AS int), 0)"


def compute_orientations(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the orientation of each point relative to its edge. NumPy equivalent of ``orientation_sql``."""

    def compute_determinant_terms(x1, y1, x2, y2, x, y):
        return (x2 - x1) * (y - y1), (y2 - y1) * (x - x1)

    left, right = compute_determinant_terms(*edges, x, y)
    orientations = np.sign(left - right)
    at_endpoint = (x == edges[2]) & (y == edges[3])
    ambiguous = np.flatnonzero(
        (abs(left - right) < _ERROR_BOUND * (abs(left) + abs(right))) & ~at_endpoint
    )
    left, right = compute_determinant_terms(
        *np.frompyfunc(Fraction, 1, 1)(
            [*edges[:, ambiguous], x[ambiguous], y[ambiguous]]
        )
    )
    orientations[ambiguous] = np.sign(left - right)
    return orientations
