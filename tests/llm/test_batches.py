"""Groups of rows stay whole and complete."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyvec.llm.batches import whole_groups


def test_no_row_is_lost_beyond_two_gigabytes():
    long = pa.py_buffer(np.zeros(64 << 20, np.uint8))
    value = pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(np.array([0, 64 << 20], np.int32)), long])
    batches = [pa.RecordBatch.from_arrays([pa.array([1 + (i > 33)]), value], names=["key", "bytes"]) for i in range(36)]
    groups = [np.diff(edges).tolist() for _, edges in whole_groups(iter(batches), ["key"])]
    assert groups == [[34], [2]]
