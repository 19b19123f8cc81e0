"""Text-folder readers and streaming jobs, on files the tests write themselves."""

from __future__ import annotations

import os
import tempfile

import pytest
from tallyvec.sources import text as T


def _write(folder, name, lines, end=b"\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        for line in lines:
            fh.write(line.encode("utf-8") + end)


def test_documents_numbering_and_cr(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    _write(folder, "b/x.txt", ["one two", "", "tab\there\r", "last"])
    _write(folder, "a.txt", ["first\r\r", " lead", " nbsp"])
    got = [tuple(r) for r in T.read_document_files(spark, folder).orderBy("doc_id").collect()]
    assert got == [(0, "a.txt", 1, "first\r"), (1, "a.txt", 2, " lead"), (2, "a.txt", 3, " nbsp"),
                   (3, "b/x.txt", 1, "one two"), (4, "b/x.txt", 2, ""),
                   (5, "b/x.txt", 3, "tab\there"), (6, "b/x.txt", 4, "last")]


def test_file_names_keep_their_characters(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="names-"), "in put+é%20")
    names = ["a b/x y.txt", "a+b/é%41.txt", "x.txt"]
    for name in names:
        _write(folder, name, ["1 a"])
    assert sorted(r.file for r in T.read_document_files(spark, folder).collect()) == sorted(names)


def test_points_of_a_file_with_a_space_in_its_name(spark):
    folder = tempfile.mkdtemp(prefix="points-")
    _write(folder, "my set.txt", ["1,2"])
    points, rejects = T.read_point_files(spark, folder, dims={"my set": 2})
    assert [(r.dataset, r.v) for r in points.collect()] == [("my set", [1.0, 2.0])] and not rejects.count()


def test_line_numbers_do_not_depend_on_splits(spark):
    folder = tempfile.mkdtemp(prefix="split-")
    lines = [f"{i} {'w' * (i % 37)}" for i in range(20000)]
    _write(folder, "big.txt", lines)
    _write(folder, "small.txt", ["1 a", "2 b"])
    want = None
    for size in ("4096", "65536", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = T.read_document_files(spark, folder).select("doc_id", "file", "line_no", "text")
            rows = sorted(map(tuple, got.collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        if want is None:
            want = rows
            assert rows[0] == (0, "big.txt", 1, "0 ")
            assert rows[-1] == (20001, "small.txt", 2, "2 b")
        assert rows == want


def test_record_files(spark):
    folder = tempfile.mkdtemp(prefix="recs-")
    # made-up record lines, some invalid
    _write(folder, "batch-000002.txt", ["7 jazz", "bad", "8  rock"])
    _write(folder, "batch-000001.txt", ["1 folk", "", "x2 pop"])
    with pytest.raises(T.InvalidLinesError):
        T.read_record_files(spark, folder)
    recs, rejects = T.read_record_files(spark, folder, on_error="drop")
    assert sorted(map(tuple, recs.collect())) == [(0, 1, "folk"), (3, 7, "jazz"), (5, 8, "")]
    assert sorted((r["line_index"], r["reason"]) for r in rejects.collect()) == [
        (1, "missing_class"), (2, "bad_id"), (4, "missing_class")]


def test_point_files(spark):
    folder = tempfile.mkdtemp(prefix="pts-")
    _write(folder, "grid2.txt", ["1,2", "1,2,", "3", "NaN,1", "0.5, 1e1"])
    _write(folder, "blobs8.txt", [",".join(["1"] * 8)])
    with pytest.raises(T.InvalidLinesError):
        T.read_point_files(spark, folder)
    pts, rejects = T.read_point_files(spark, folder, on_error="drop")
    got = sorted((r["dataset"], r["point_id"], tuple(r["v"])) for r in pts.collect())
    assert got == [("blobs8", 0, (1.0,) * 8), ("grid2", 0, (1.0, 2.0)), ("grid2", 1, (1.0, 2.0)),
                   ("grid2", 4, (0.5, 10.0))]
    assert sorted((r["point_id"], r["reason"]) for r in rejects.collect()) == [
        (2, "wrong_dimension"), (3, "bad_number")]


def _land(spark, df, folder, files, order):
    df.repartitionByRange(files, *order).write.parquet(folder)
