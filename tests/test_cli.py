"""The command-line runner writes a job's result."""

from lapsewatch.__main__ import main


def test_cli_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "matrix")
    main(["evaluation.confusion_matrix", small_dir, "--write", out])
    written = spark.read.parquet(out)
    assert written.columns == ["model_name", "split", "churn", "prediction", "n"]
    pairs = written.select("model_name", "split").distinct().count()
    assert written.count() == 4 * pairs


def test_cli_runs_stream_jobs(spark, small_dir, tmp_path):
    out = str(tmp_path / "lines")
    main(["streaming.lines.incremental_line_load", small_dir, "--write", out])
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    assert spark.read.parquet(out).count() == raw.count()
