"""Writing and reading landed files: where a file is made, what it holds, and how many tasks read them."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from strata.sources import landing


def test_files_are_made_outside_the_folder_that_tasks_share(tmp_path, monkeypatch):
    local, opened = fs.LocalFileSystem(), []

    def note(path):
        opened.append(Path(path))
        return local.open_output_stream(path)

    spied = SimpleNamespace(type_name="local", create_dir=local.create_dir, open_output_stream=note, move=local.move, delete_dir=local.delete_dir)
    monkeypatch.setattr(fs, "FileSystem", SimpleNamespace(from_uri=lambda root: (spied, root)))
    rows = pa.RecordBatch.from_pydict({"folder": ["era", None, "era"], "file_name": ["1.json", None, "2.json"], "text": ['{"é": 1}', None, ""]})
    assert [batch.to_pydict() for batch in landing._file_writer(str(tmp_path), [])([rows])] == [{"files": [3]}]
    assert {p.relative_to(tmp_path).as_posix(): p.read_text("utf-8") for p in tmp_path.rglob("*.json")} == {"era/1.json": '{"é": 1}', "era/2.json": ""}
    assert len(opened) == 2 and not any(p.parent == tmp_path / "era" for p in opened)
    assert [p.name for p in tmp_path.iterdir()] == ["era"]


def test_texts_are_read_whole_and_bad_bytes_replaced(spark, tmp_path):
    contents = {"a.json": '{"é": 1}'.encode(), "b.json": b"\xff!", "c.json": b""}  # b.json is no UTF-8 on purpose
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    names = spark.createDataFrame([(name,) for name in contents], "filename string")
    got = dict(map(tuple, landing.read_text_files(names, str(tmp_path)).collect()))
    assert got == {"a.json": '{"é": 1}', "b.json": "�!", "c.json": ""}
