import threading

import pytest

from kentro.sources.folders import Folder, for_each_name


def test_for_each_name_processes_all_names_concurrently():
    names = [str(number) for number in range(2500)]
    seen = []
    barrier = threading.Barrier(2)

    def record_name(name: str) -> None:
        barrier.wait(timeout=30)
        seen.append(name)

    for_each_name(record_name, iter(names))
    assert sorted(seen) == sorted(names)


def test_for_each_name_propagates_exceptions(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    root = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        for_each_name(lambda name: (root / name).refuse_existing(), ["free", "taken"])
