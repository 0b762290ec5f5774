"""Named files on a store that is no mounted folder: written whole, replaced, and all read back."""

import os

import pytest
from pyarrow import fs
from transitcounts.sources.raw_files import read_report_folder


@pytest.fixture
def store(tmp_path):
    """Connects to `store://` folders, which only this function can find."""
    root = str(tmp_path)

    def open_store(folder):
        assert folder.startswith("store://")
        return fs.SubTreeFileSystem(root, fs.LocalFileSystem()), folder.removeprefix("store://")

    return open_store


def test_hidden_files_of_others_are_read(spark, tmp_path):
    for name in ("a.json", "_b.JSON", ".c.json", "d.txt"):
        (tmp_path / name).write_text(name)
    assert {r.upload_guid for r in read_report_folder(spark, f"file://{tmp_path}").collect()} == {"a", "_b", ".c"}
    (tmp_path / "none").mkdir()
    assert read_report_folder(spark, str(tmp_path / "none")).collect() == []
