"""Tests for text file I/O, model persistence and scratch storage."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyline import session
from tallyline.functions.fitting import Line
from tallyline.sources import text, workspace
from tallyline.sources.models import load_line, save_line
from tallyline.sources.tables import searches_from_texts
from tests.compare import assert_rows, read_output_lines


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_lines_round_trip(spark, lines_of, tmp_path, compression):
    lines = lines_of(["", " ", 'a,"b"\t', "é\u2028🍎", "twice", "twice"]).select("line")
    text.write_lines(lines, F.col("line"), f"{tmp_path}/out", compression)
    assert_rows(text.read_lines(spark, f"{tmp_path}/out"), lines)


def test_round_trip_preserves_byte_order_marks(spark, lines_of, tmp_path):
    lines = (
        lines_of([f"\ufeffline {i}" for i in range(9)]).repartition(3).select("line")
    )
    text.write_lines(lines, F.col("line"), f"{tmp_path}/out")
    assert_rows(text.read_lines(spark, f"{tmp_path}/out"), lines)


def test_writers_do_not_overwrite_existing_path(lines_of, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        text.write_lines(lines_of(["a"]), F.col("line"), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.write_table(lines_of(["a"]), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_write_in_order_produces_single_sorted_file(spark, tmp_path):
    shuffled = spark.range(30).repartition(5)
    text.write_in_order(shuffled, F.col("id").cast("string"), "id", f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/part-*"))) == 1
    assert read_output_lines(tmp_path / "out") == [str(i) for i in range(30)]


@pytest.mark.parametrize("line", [Line(1 / 3, -2.5e-17), Line(None, None)])
def test_model_is_saved_at_full_precision(spark, tmp_path, line):
    save_line(spark, line, f"{tmp_path}/model")
    assert len(read_output_lines(tmp_path / "model")) == 2
    assert load_line(spark, f"{tmp_path}/model") == line


def test_load_line_requires_exactly_two_lines_across_part_files(spark, tmp_path):
    (tmp_path / "part-00003").write_text("9.5\n")
    (tmp_path / "part-00007").write_text("1.2500000\n")
    assert load_line(spark, str(tmp_path)) == Line(9.5, 1.25)
    (tmp_path / "part-00009").write_text("3\n")
    with pytest.raises(ValueError, match="two lines"):
        load_line(spark, str(tmp_path))


def test_searches_from_texts_assigns_sequential_ids(spark):
    assert_rows(
        searches_from_texts(spark, [("a b", 3), ("", 1)]), [(1, "a b", 3), (2, "", 1)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = workspace.materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_paths_created_in_scope(spark):
    existing_df = workspace.materialize(spark.range(1), "before")
    with workspace.scratch_scope(spark):
        scoped_path = workspace.scratch_path(spark, "inside")
        workspace.write_table(existing_df, scoped_path)
    assert not Path(scoped_path).exists()
    assert existing_df.count() == 1


def test_shuffle_partitions_are_tuned_only_when_unset(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "input.txt").write_text("x" * 50_000)
    new_session = spark.newSession()
    session.tune_shuffle_partitions(new_session, str(tmp_path))
    assert session.get_shuffle_partitions(new_session) == 8
    new_session.conf.unset(session.PARTITIONS_SETTING)
    session.tune_shuffle_partitions(new_session, str(tmp_path))
    assert session.get_shuffle_partitions(new_session) == 5000


def mock_session_without_shared_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_session_without_shared_dir(master))


def test_local_session_falls_back_to_temp_dir():
    shared_dir = workspace.shared_folder(mock_session_without_shared_dir("local[2]"))
    assert shared_dir == f"file://{tempfile.gettempdir()}"
