import pytest

from starloom.__main__ import main
from starloom.sources.store import VersionedStore


def test_cli_runs_job_and_prints_results(spark, odd_dir, output, capsys):
    main(["recommend_all_users", "--data-dir", odd_dir, "--output", output, "--k", "1"])
    assert "movie_id" in capsys.readouterr().out
    assert (
        VersionedStore(spark, output)
        .read("recommendations")
        .filter("position > 1")
        .isEmpty()
    )
