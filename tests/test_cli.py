"""The command line entry."""

from percurso.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_jobs():
    names = job_names()
    assert "gold_top5_agencies" in names and "quality_report" in names and "layer_store" not in names


def test_runs_a_job(spark, capsys, workdir):
    main(["gold_top_transport_mode", data_dir("sf0.001"), "--out", workdir, "--show", "3"])
    assert "meio_transporte" in capsys.readouterr().out
