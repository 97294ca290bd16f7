from __future__ import annotations

import pytest

from orderflow.sources.files import Location

SPECIAL_FILE_NAMES = [
    "a b",
    "date=2024-01-01",
    "line\nbreak",
    "one, two",
    "p%3Aq",
    "é#?\U0001f35c",
]


def write_files(directory, names, content=""):
    directory.mkdir()
    for name in names:
        (directory / name).write_text(content)
    return directory


@pytest.mark.parametrize("names", [[], ["one"], SPECIAL_FILE_NAMES])
def test_listing_preserves_names_and_skips_marker_and_hidden_files(
    spark, tmp_path, names
):
    directory = write_files(tmp_path / "folder", [*names, "_SUCCESS", ".hidden"])
    assert Location(spark, directory).names() == names
    assert Location(spark, directory / "absent").names() == []


def test_directory_merge_adds_files_without_overwriting(spark, tmp_path):
    target = Location(spark, tmp_path / "lake" / "live")
    for batch, names in {"first": ["a", "b"], "second": ["c"]}.items():
        Location(spark, write_files(tmp_path / batch, names, batch)).merge_into(target)
    assert target.names() == ["a", "b", "c"]

    with pytest.raises(FileExistsError):
        Location(spark, write_files(tmp_path / "third", ["a"], "third")).merge_into(
            target
        )
    assert (target / "a").read_text() == "first"
