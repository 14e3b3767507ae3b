from pathlib import Path

import pytest

from railgap.cli import API_KEY_ENV_VAR, main
from railgap.jobs import discover_jobs


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_run_passes_options_and_writes_result(spark, town, tmp_path, capsys):
    main(
        [
            "run",
            "underserved_report",
            "--data",
            town,
            "--out",
            str(tmp_path),
            "--set",
            "size=3",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/results/underserved_report").count() == 3
    assert (tmp_path / "report").exists() and "robust_score" in capsys.readouterr().out


def test_run_fails_fast_on_unknown_option():
    with pytest.raises(SystemExit, match="no option 'radius'"):
        main(["run", "stop_access", "--data", "unused", "--set", "radius=2"])


def test_fetch_requires_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_ENV_VAR):
        main(["fetch", "--data", "unused", "--endpoint", "http://service.invalid"])
