"""Tests for recursive file listing, incremental loading and streaming ingestion."""

import json
from datetime import timedelta

import pytest

from feedyard.sources import listing
from feedyard.sources.files import Files
from feedyard.sources.inputs import create_paths_df
from feedyard.sources.landing import get_loaded_files, iter_new_files
from feedyard.sources.listing import listed_files
from feedyard.sources.parquet_files import load_by_name, load_new_files
from feedyard.streaming.increments import FileStream
from feedyard.streaming.ingest import ingest_files
from tests.support import (
    SimulatedCrash,
    sort_records,
    rows,
    stopping_at_publish,
    values,
    write_parquet,
)

TABLE_SCHEMA = "folder string, n long"
AUXILIARY_FILES = (
    "_SUCCESS",
    "2024/_SUCCESS",
    "2024/.a.parquet.crc",
    "2024/_temporary/0/a.parquet",
    "b.parquet._COPYING_",
)


def touch(path, content=b""):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.fixture
def source(tmp_path):
    for name in AUXILIARY_FILES:
        touch(tmp_path / "in [1]" / name)
    return FileStream(str(tmp_path / "in [1]"), str(tmp_path / "checkpoint"))


@pytest.mark.parametrize(("local_limit", "per_visit"), [(512, 64), (0, 64), (0, 1)])
def test_distributed_listing_matches_driver_listing(
    spark, tmp_path, monkeypatch, local_limit, per_visit
):
    monkeypatch.setattr(listing, "LOCAL_LISTING_LIMIT", local_limit)
    monkeypatch.setattr(listing, "FOLDERS_PER_VISIT", per_visit)
    file_sizes = {
        "a": 0,
        "2024/11/03/a": 1,
        "2024/_b 100% é+#?": 2,
        ".hidden/day=1/[c]": 3,
    }
    for name in (*file_sizes, *AUXILIARY_FILES):
        touch(tmp_path / name, b"x" * file_sizes.get(name, 9))
    with listed_files(spark, str(tmp_path)) as files_df:
        assert rows(files_df) == sort_records(
            (f"file:{tmp_path / name}", size) for name, size in file_sizes.items()
        )


def test_listing_falls_back_to_driver_for_hadoop_only_file_system(
    spark, tmp_path, monkeypatch, set_conf, caplog
):
    monkeypatch.setattr(listing, "LOCAL_LISTING_LIMIT", 1)
    set_conf({"fs.viewfs.mounttable.tree.link./in": tmp_path.as_uri()})
    for name in ("a", "b/c", "b/d"):
        touch(tmp_path / name)
    assert listing.list_file_paths(spark, "viewfs://tree/in") == [
        f"viewfs://tree/in/{name}" for name in ("a", "b/c", "b/d")
    ]
    assert "executors cannot list" in caplog.text


def test_collects_only_new_files_when_50000_are_already_loaded(
    spark, store, tmp_path, monkeypatch
):
    table = store.table("t")
    loaded_paths = [
        tmp_path / f"in/{n % 10}/{n % 200}/{n}.parquet" for n in range(50_000)
    ]
    for path in loaded_paths:
        touch(path)
    get_loaded_files(table).table.create(
        create_paths_df(spark, [f"file:{path}" for path in loaded_paths])
    )
    for number in (1, 2):
        write_parquet(tmp_path / f"in/{number}/new.parquet", "n long", [(number,)])

    seen, original_entries = [], Files._entries
    monkeypatch.setattr(
        Files,
        "_entries",
        lambda *args: (
            seen.append(entry) or entry for entry in original_entries(*args)
        ),
    )
    (new_files,) = iter_new_files(str(tmp_path / "in"), table)
    assert new_files == [
        f"file:{tmp_path}/in/{number}/new.parquet" for number in (1, 2)
    ]
    assert len(seen) == listing.LOCAL_LISTING_LIMIT + 1
    load_new_files(str(tmp_path / "in"), table, "n long")
    assert values(table.read(), "n") == [1, 2]


def test_interrupted_load_resumes_after_last_committed_batch(store, tmp_path):
    for number in range(5):
        write_parquet(tmp_path / f"in/{number}/a.parquet", "n long", [(number,)])
    table = store.table("t")
    options = {"folder_column": "folder", "files_per_load": 2}
    with stopping_at_publish(2), pytest.raises(SimulatedCrash):
        load_new_files(str(tmp_path / "in"), table, TABLE_SCHEMA, **options)
    assert table.read().count() == 2
    load_new_files(str(tmp_path / "in"), table, TABLE_SCHEMA, **options)
    assert rows(table.read()) == [(str(number), number) for number in range(5)]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_stream_loads_nested_files_exactly_once_across_restarts(
    store, source, tmp_path, file_format
):
    def write_input_file(folder, name, number):
        path = tmp_path / "in [1]" / folder / name
        if file_format == "parquet":
            write_parquet(path, "N int, folder string", [(number, "not this")])
        else:
            touch(
                path,
                (
                    json.dumps({"n": number})
                    if file_format == "json"
                    else f"n\n{number}\n"
                ).encode(),
            )

    first_batch = [("", "a", 1), ("2024/11/03", "a", 2), ("2024/11/04", "a", 3)]
    second_batch = [
        ("2024/11/03", "b.DATA", 4),
        ("2024", "a", 5),
        ("_day=1/100% é+/a/b/c", "a", 6),
    ]
    table, expected = store.table("streamed"), []
    for batch in (first_batch, second_batch, []):
        for folder, name, number in batch:
            write_input_file(folder, name, number)
            expected.append((folder, number))
        ingest_files(
            source, table, TABLE_SCHEMA, file_format, folder_column="folder"
        ).awaitTermination()
        assert rows(table.read()) == sort_records(expected)
    if file_format == "parquet":
        load_by_name(
            source.path, store.table("batch"), TABLE_SCHEMA, folder_column="folder"
        )
        assert rows(store.table("batch").read()) == sort_records(expected)


@pytest.mark.parametrize(
    "name",
    ["2024/11/_c.PARQUET", "2024/.c", "_late/c.parquet", "2024/.late/11/c.parquet"],
)
def test_stream_fails_on_hidden_path_at_any_depth(store, source, tmp_path, name):
    write_parquet(tmp_path / "in [1]" / name, "n long", [(1,)])
    with pytest.raises(OSError, match=name):
        ingest_files(source, store.table("t"), "n long")


@pytest.mark.parametrize("content", [b"", b"made up for the test: not Parquet"])
def test_running_stream_fails_on_corrupt_file(store, source, tmp_path, content):
    polling_source = FileStream(
        source.path, source.checkpoint, timedelta(milliseconds=100)
    )
    query = ingest_files(polling_source, store.table("t"), "n long")
    try:
        touch(tmp_path / "in [1]/2024/11/bad.parquet", content)
        with pytest.raises(Exception, match="2024/11/bad.parquet"):
            query.awaitTermination(120)
    finally:
        query.stop()
    write_parquet(tmp_path / "in [1]/2024/11/bad.parquet", "n long", [(1,)])
    ingest_files(source, store.table("t"), "n long").awaitTermination()
    assert values(store.table("t").read(), "n") == [1]
