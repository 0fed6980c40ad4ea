"""Physical plan checks: pruned scans, one scan per report, bounded top-k, no Python rows."""

import pytest

from lakeworks.plans import citizen_lake, citizen_reports, citizen_search, orders, processes, texts


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text):
    return text.count("FileScan parquet")


def test_flagship_reads_one_column_and_takes_top_k(spark, small_dir):
    p = plan(citizen_reports.top10_female_countries(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in p
    assert "TakeOrderedAndProject" in p
    assert "HashAggregate" in p and "partial_count" in p


@pytest.mark.parametrize("query", [citizen_search.term_occurrences, citizen_search.term_cell_hits,
                                   citizen_search.term_hits_all_columns, citizen_search.term_stats_by_load_date])
def test_term_reports_scan_once(spark, small_dir, query):
    p = plan(query(spark, small_dir))
    assert scans(p) == 1


def test_two_column_scan_prunes(spark, small_dir):
    df = citizen_lake.citizen_name_country_scan(spark, small_dir)
    p = plan(df)
    assert "ReadSchema: struct<name:string>" in p or "ReadSchema: struct<name:string,country:string>" in p


def test_data_line_filter_is_one_pattern(spark, small_dir):
    p = plan(citizen_reports.population_by_country(spark, small_dir))
    assert p.count("RLIKE") == 1
    assert "from_csv" in p


def test_no_python_evaluation_in_jvm_reports(spark, small_dir):
    for q in (citizen_reports.population_by_country, citizen_reports.females_by_country,
              citizen_search.term_occurrences, orders.customer_order_summary, processes.process_resource_metrics,
              texts.word_lookup, texts.text_tokens):
        p = plan(q(spark, small_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p, q.__name__


def test_word_lookup_shuffles_no_tokens(spark, small_dir):
    p = plan(texts.word_lookup(spark, small_dir))
    assert "Generate" not in p


def test_join_side_is_pre_aggregated(spark, small_dir):
    p = plan(orders.orders_by_citizen_country(spark, small_dir))
    assert p.count("HashAggregate") + p.count("SortAggregate") + p.count("ObjectHashAggregate") >= 4


def test_line_index_does_not_shuffle_text(spark, small_dir):
    from lakeworks.operators.lines import line_offsets
    files = spark.read.parquet(f"{small_dir}/text_files.parquet")
    p = plan(line_offsets(files, "content", ["file_id"]))
    assert "Exchange" not in p
