"""Tests for the command-line interface, using synthetic call data."""

import json

from callveil.cli import JOBS, main
from callveil.objects import ObjectFolder
from callveil.queries.catalog import QUERIES
from callveil.sinks.outputs import Outputs
from tests.builders import (
    at,
    delivery_row,
    recording_row,
    spoken_word_rows,
    upload_event,
    make_wav,
)
from tests.compare import files_in, rows


def test_list_prints_all_jobs_and_queries(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(QUERIES) + 2


def test_query_saves_result_as_parquet(spark, warehouse, tmp_path):
    tables = warehouse(recordings=[recording_row("a.wav", make_wav([0, 1]))])
    main(
        [
            "query",
            "probe_recordings",
            "--tables",
            tables.folder,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        ("a.wav", "OK", 1000, 1, 16, 2, 2, 1)
    ]


def test_runs_job_on_audio_folder_with_settings_file(warehouse, outputs, tmp_path):
    tables = warehouse(
        object_events=[delivery_row(1, upload_event("a.wav", bucket="calls"))],
        spoken_words=spoken_word_rows(1, "a.wav", "pin 4821"),
    )
    audio = ObjectFolder(str(tmp_path / "audio"))
    audio.write("a.wav", make_wav([5] * 5, rate=5))
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"audio_bucket": "calls", "entity_types": ["PIN"]})
    )
    path_options = {
        "tables": tables.folder,
        "out": outputs.root,
        "audio": audio.root,
        "muted-audio": audio.root,
    }
    main(
        [
            "run",
            "protect_uploads",
            f"--settings={settings_path}",
            *(f"--{name}={path}" for name, path in path_options.items()),
        ]
    )
    assert files_in(audio) == {
        "a.wav": make_wav([5] * 5, rate=5),
        "a-redacted.wav": make_wav([5, 5, 0, 0, 5], rate=5),
    }


def test_runs_file_based_and_shared_index_jobs(warehouse, tmp_path):
    tables = warehouse(
        recordings=[recording_row("a.wav", make_wav([5] * 4))],
        mute_requests=[(1, at(0), "a.wav", [("0.001", "0.002")])],
    )
    audio = ObjectFolder(str(tmp_path / "audio"))
    audio.write("a.wav", make_wav([5] * 4))

    def run_job(job, **path_options):
        path_options |= {"tables": tables.folder, "out": tmp_path / job}
        main(["run", job, *(f"--{name}={path}" for name, path in path_options.items())])
        return Outputs(tables.spark, str(path_options["out"]))

    run_job("index_tables", indexes=tmp_path / "shared")
    for outputs in (
        run_job("mute", indexes=tmp_path / "shared"),
        run_job("mute_long", audio=audio.root),
    ):
        assert files_in(outputs.muted_audio) == {
            "a-redacted.wav": make_wav([5, 0, 0, 5])
        }
    inventory = (
        run_job("take_inventory", audio=audio.root, transcripts=audio.root)
        .table("inventory")
        .read()
    )
    assert rows(inventory, "status") == [("IGNORED",), ("OK",)]
