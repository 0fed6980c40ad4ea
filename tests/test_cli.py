from lakeworks.__main__ import discover_jobs, main


def test_jobs_are_discovered():
    jobs = discover_jobs()
    assert {"top10_female_countries", "text_word_count", "order_stream_upsert"} <= set(jobs)
    assert "run_daily_population" not in jobs


def test_run_writes_parquet(spark, small_dir, scratch):
    assert main(["population_by_country", small_dir, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
