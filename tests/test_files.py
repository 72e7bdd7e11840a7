"""Tests for bulk file moves."""

import pytest

from cohortspark.sources.files import FileSystemClient


def test_move_all_moves_each_file_to_its_destination(spark, tmp_path):
    for index in range(50):
        (tmp_path / str(index)).write_text(str(index))
    FileSystemClient(spark).move_all(
        {f"{tmp_path}/{n}": f"{tmp_path}/moved/{n}" for n in range(50)}
    )
    assert [path.name for path in tmp_path.iterdir()] == ["moved"]
    assert all((tmp_path / "moved" / str(n)).read_text() == str(n) for n in range(50))


def test_move_all_rejects_existing_or_duplicate_destinations(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        FileSystemClient(spark).move_all({f"{tmp_path}/a": f"{tmp_path}/b"})
    with pytest.raises(ValueError, match="same place"):
        FileSystemClient(spark).move_all(
            {f"{tmp_path}/{name}": f"{tmp_path}/c" for name in "ab"}
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a": "a",
        "b": "b",
    }
