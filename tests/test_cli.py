import os

from tidewater.__main__ import jobs, main


def test_every_plan_job_is_listed():
    found = jobs()
    assert {"top_ten_words", "staff", "combined_job_ranking", "hinted_joins", "year_age_stats"} <= set(found)
    assert "count_distinct_words" not in found


def test_run_saves_a_new_table(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["run", "top_ten_words", os.path.join(data_root, "sf0.001"), out])
    saved = spark.read.parquet(out)
    assert saved.columns == ["rank", "word", "count"] and saved.count() == 10
