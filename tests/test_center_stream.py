"""Streamed centers against a day-by-day traversal in plain Python."""

from __future__ import annotations

import hashlib
import math

import pytest
from tallyvec.streaming import centers


def chosen(pool: dict, k: int) -> dict:
    order = [min(pool, key=lambda i: hashlib.md5(f"1238164:{i}".encode()).hexdigest())] if pool else []
    while len(order) < min(k, len(pool)):
        order.append(min((i for i in pool if i not in order), key=lambda i: (-min(math.dist(pool[i], pool[j]) for j in order), i)))
    return {i: pool[i] for i in order}


def test_rejects_no_centers(spark, tmp_path):
    with pytest.raises(ValueError):
        centers.start_center_stream(spark, str(tmp_path), str(tmp_path), str(tmp_path), k=0)
