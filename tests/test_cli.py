from orderlens.cli import available_jobs, main
from tests.conftest import data_dir


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "yoy")
    assert main(["run", "yoy_sales", "--data", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == available_jobs()["yoy_sales"](spark, data_dir("sf0.001")).count()


def test_list(capsys):
    assert main(["list"]) == 0
    assert "order_gap_histogram" in capsys.readouterr().out
