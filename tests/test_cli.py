"""The command line writes a query's result where it is told to."""

from pitchline.__main__ import main
from pitchline.plans import teams
from tests.oracle import spark_rows


def test_run_writes_the_query_result(spark, odd, tmp_path):
    out = str(tmp_path / "counts")
    main(["run", "plans.teams.result_counts", odd, "--out", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(teams.result_counts(spark, odd))
