from lakeworks.sinks.catalog import create_database, list_databases
from lakeworks.sources.remote import scan_csv_urls


def test_databases(spark, scratch):
    create_database(spark, "lw_sources_test", f"{scratch}/db")
    create_database(spark, "lw_sources_test", f"{scratch}/db")
    assert [r[0] for r in list_databases(spark, "lw_sources_test").collect()] == ["lw_sources_test"]


def test_urls_are_fetched_to_one_table(spark, tmp_path):
    texts = ['a,b\n1,"x\ny"\n2,é', "a,b\n", 'a,b\n3,"long %s"\n' % ("z" * 3_000_000)]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    urls = spark.createDataFrame([((tmp_path / f"{i}.csv").as_uri(),) for i in (0, 1, 2, 2)], "url string")
    got = scan_csv_urls(spark, urls, f"{tmp_path}/landing", "a string, b string").collect()
    assert sorted(map(tuple, got)) == [("1", "x\ny"), ("2", "é"), ("3", "long " + "z" * 3_000_000)]
