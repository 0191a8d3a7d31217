from touchline.__main__ import main


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "card")
    main(["scores.pass_accuracy", sf001, "--output", out])
    assert spark.read.parquet(out).columns == ["match_id", "player_id", "pass_accuracy"]
    assert spark.read.parquet(out).count() > 0
