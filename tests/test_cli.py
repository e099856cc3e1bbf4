import os
import subprocess
import sys
from pathlib import Path

import pytest

from tapstand import catalog
from tapstand.cli import main
from tapstand.sources.outputs import Output
from tapstand.sources.scratch import CHECKPOINT_DIR_KEY
from tests.support import rows, values


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == catalog.discover_jobs().keys()


def test_describe_shows_job_description_and_options(capsys):
    main(["describe", "grid_search"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("Cross-validate") and "--set depths=3,6,9" in stdout


def test_run_passes_options_to_job(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "nearest_neighbour_status",
            small_dir,
            "--set",
            "k=1",
            "--output",
            str(tmp_path),
        ]
    )
    votes = values(
        Output(spark, str(tmp_path)).read("nearest_neighbour_status"), "n_votes"
    )
    assert set(votes) == {1, None}


@pytest.mark.parametrize(
    "job, option, complaint",
    [
        ("preview", "n=3", "has no option n"),
        ("grid_search", "depths=3,deep", "takes a value like"),
        ("hypothesis_report", "zero_is_unknown=no", "takes a value like"),
    ],
)
def test_invalid_option_exits_before_job_starts(job, option, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", job, "unread", "--set", option])


def test_run_writes_output_and_removes_intermediate_files(single_dir, tmp_path):
    checkpoint_dir = tmp_path / "shared"
    output_dir = tmp_path / "output"
    checkpoint_dir.mkdir()
    (checkpoint_dir / "notes.txt").write_text("mine")
    submit_args = (
        f"--master local[2] --conf {CHECKPOINT_DIR_KEY}={checkpoint_dir} pyspark-shell"
    )
    subprocess.run(
        [
            sys.executable,
            "-m",
            "tapstand",
            "run",
            "box_stats",
            single_dir,
            "--output",
            output_dir,
        ],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        cwd=Path(catalog.__file__).parents[1],
        # The JVM exits shortly after Python. Reading their shared stdout pipe waits for both.
        stdout=subprocess.PIPE,
        check=True,
        timeout=300,
    )
    assert [path.name for path in checkpoint_dir.rglob("*") if path.is_file()] == [
        "notes.txt"
    ]
    assert (checkpoint_dir / "tapstand").is_dir() and list(
        output_dir.glob("*/box_stats/*.parquet")
    )
