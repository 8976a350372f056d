"""Test the file-based jobs and their CLI. The malformed lines are synthetic test data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from tests.support.compare import assert_same_rows
from windrow import cli
from windrow.jobs.export import export_examples_from_files
from windrow.plans import runs
from windrow.settings import JobSettings, TrainingSettings, WindowSettings
from windrow.training.blocks import NUM_WORKERS_KEY

HEADER = (
    "Epoch,EpochDuration(s),AvgTrainingLoss,ValidationLoss,Accuracy,Precision,Recall,F1Score,"
    "LearningRate,Executor,TotalMemory(MB),FreeMemory(MB),Partitions"
)
SETTINGS = JobSettings(
    window=WindowSettings(size=4),
    training=TrainingSettings(hidden=6, center=True, epochs=3, batch_size=40),
)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def crash_after_epoch(epoch):
    def after_epoch(record):
        if record.epoch == epoch:
            raise Stopped

    return after_epoch


def write_input(
    base_dir: Path, shards: dict[str, list[str]], embeddings: list[str]
) -> str:
    for name, lines in {**shards, "../embeddings/part-0": embeddings}.items():
        path = (base_dir / "tokens" / name).resolve()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
    return str(base_dir)


@pytest.fixture
def input_dir(tmp_path):
    rng = np.random.default_rng(3)
    lines = [",".join(map(str, rng.integers(0, 12, n))) for n in range(1, 40)]
    vectors = [f"{n}\t" + ",".join(map(str, rng.normal(size=3))) for n in range(10)]
    shards = {"a.txt": [*lines[:20], "[1, 2]"], "b.txt": lines[20:]}
    return write_input(tmp_path / "input", shards, [*vectors, "11\t1,2,3,4"])


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


def test_quarantines_malformed_lines_and_wrong_width_vectors(
    spark, input_dir, output_dir
):
    export_examples_from_files(spark, input_dir, output_dir, SETTINGS)
    malformed_df = spark.read.parquet(f"{output_dir}/quarantine/malformed_tokens")
    assert malformed_df.collect() == [("a.txt", 21, "malformed", "[1, 2]")]
    wrong_width_df = spark.read.parquet(f"{output_dir}/quarantine/other_widths")
    assert wrong_width_df.collect() == [(11, [1, 2, 3, 4])]


def test_writes_one_metrics_file_per_run_sorted_by_epoch(
    spark, small_dir, awkward_dir, output_dir
):
    runs.write_metrics(spark, small_dir, output_dir)
    runs.write_metrics(spark, awkward_dir, output_dir)
    paths = sorted(Path(output_dir).glob("run_metrics/*/*.csv"))
    assert [path.parent.name for path in paths] == [f"run_id={n}" for n in (1, 2, 3, 4)]
    header, *lines = paths[0].read_text().splitlines()
    assert [header, *(line[:3] for line in lines)] == [
        HEADER,
        "1,,",
        "2,,",
        "3,,",
        "5,,",
    ]
    assert paths[2].read_text().splitlines()[1:] == ["3,,1.0,,,,,,,,,,"]


@pytest.mark.usefixtures("spark")
def test_cli_runs_every_job(input_dir, output_dir, tmp_path, capsys):
    assert cli.main(["validate", input_dir, output_dir]) == 1
    assert "wrong_width" in capsys.readouterr().out

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[window]\nsize = 2\n[training]\nepochs = 1\n")
    common_args = [output_dir, "--settings", str(settings_path)]
    assert cli.main(["train", "--resume", input_dir, *common_args]) == 0
    assert cli.main(["examples", input_dir, *common_args]) == 0
    for job in ("score", "evaluate"):
        assert cli.main([job, input_dir, f"{output_dir}/model", output_dir]) == 0
    expected_outputs = "epochs evaluation examples metrics model predictions quarantine"
    assert (
        sorted(path.name for path in Path(output_dir).iterdir())
        == expected_outputs.split()
    )


@pytest.mark.parametrize("query", [runs.best_epoch, runs.write_metrics])
def test_cli_writes_query_result(spark, awkward_dir, output_dir, query):
    assert cli.main(["query", query.__name__, awkward_dir, output_dir]) == 0
    result_df = spark.read.parquet(f"{output_dir}/results/{query.__name__}")
    assert_same_rows(result_df, query(spark, awkward_dir))
    assert Path(output_dir, "run_metrics").exists() == (query is runs.write_metrics)


def test_cli_flags_override_settings_file(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('lookup = "token"\nstrict = true\n[training]\nhidden = 7\n')
    argv = ["train", "in", "out", "--settings", str(path), "--lookup", "position"]
    expected = JobSettings(
        lookup="position", strict=True, training=TrainingSettings(hidden=7)
    )
    assert cli.read_settings(cli.build_parser().parse_args(argv)) == expected


@pytest.mark.parametrize(
    "values",
    [
        {"lookup": "nearest"},
        {"window": {"size": 0}},
        {"split": {"validation_share": 1}},
        {"training": {"workers": -1}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        JobSettings.from_mapping(values)
