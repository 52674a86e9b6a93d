"""Work folders live under the shared checkpoint root, are unique, and only they can be discarded."""

from __future__ import annotations

import os

import pytest

from reelhouse.session import checkpoint_root, child_names, discard_work_dir, materialise, path_exists, work_dir


def test_work_dirs_are_unique_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/reelhouse/job-") and second.startswith(root + "/reelhouse/job-")


def test_only_work_dirs_can_be_discarded(spark, tmp_path):
    with pytest.raises(ValueError):
        discard_work_dir(spark, str(tmp_path))
    frame = materialise(spark, spark.range(5), "probe")
    assert frame.count() == 5
    folder = frame.inputFiles()[0].rsplit("/", 1)[0]
    assert path_exists(spark, folder)
    discard_work_dir(spark, folder)
    assert not path_exists(spark, folder)
    assert os.path.isdir(str(tmp_path))


def test_child_names_lists_one_level(spark, tmp_path):
    (tmp_path / "a=1").mkdir()
    (tmp_path / "a=1" / "deep").mkdir()
    (tmp_path / "b.txt").write_text("x")
    assert sorted(child_names(spark, str(tmp_path))) == ["a=1", "b.txt"]
    assert child_names(spark, str(tmp_path / "missing")) == []
