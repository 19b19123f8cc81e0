"""Distances by matrix product: their error bound, and exact values for the pairs picked from them."""

from __future__ import annotations

import numpy as np
import pytest

from tallyvec.functions.kernels import measured, rough_sqdist, sqdist


@pytest.mark.parametrize("kind", [np.float32, np.float64])
@pytest.mark.parametrize("scale, shift", [(1, 0), (1e-3, 1e4), (1e-30, 0), (1e40, 0)])
def test_rough_distances_stay_within_their_bound(kind, scale, shift):
    draw = np.random.default_rng(6)
    x, y = (draw.normal(size=(n, 32)) * scale + shift for n in (70, 90))
    y[:5] = x[:5]
    exact = sqdist(x, y)
    rough, off = rough_sqdist(x, y, kind)
    assert np.abs(rough - exact).max() <= off < max(exact.max() / 1e3, 1e-300)
    for wanted in (exact >= np.sort(exact, axis=None)[-9], exact >= 0):
        r, c, d2 = measured(x, y, wanted)
        assert len(r) == wanted.sum() and (d2 == exact[r, c]).all()
