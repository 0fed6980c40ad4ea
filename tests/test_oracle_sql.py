"""Each query with a SQL statement of its result is compared with DuckDB over the same tables."""

import math

import duckdb
import pytest

from lakeworks.plans import citizen_reports, citizen_search, order_changes, orders, processes

TABLES = ("citizen_lines", "order_extract", "proc_samples", "text_files", "docx_files")

CASES = {
    "females_by_country": (citizen_reports.females_by_country, citizen_reports.FEMALES_BY_COUNTRY_SQL),
    "top10_female_countries": (citizen_reports.top10_female_countries, citizen_reports.TOP10_FEMALE_COUNTRIES_SQL),
    "population_by_country_raw": (citizen_reports.population_by_country_raw,
                                  citizen_reports.POPULATION_BY_COUNTRY_RAW_SQL),
    "french_citizen_count": (citizen_reports.french_citizen_count, citizen_reports.FRENCH_CITIZEN_COUNT_SQL),
    "citizen_header_strip": (citizen_reports.citizen_header_strip, citizen_reports.CITIZEN_HEADER_STRIP_SQL),
    "citizen_field_extract": (citizen_reports.citizen_field_extract, citizen_reports.CITIZEN_FIELD_EXTRACT_SQL),
    "population_by_country": (citizen_reports.population_by_country, citizen_reports.POPULATION_BY_COUNTRY_SQL),
    "population_by_country_sql": (citizen_reports.population_by_country_sql,
                                  citizen_reports.POPULATION_BY_COUNTRY_SQL),
    "country_population_ranking": (citizen_reports.country_population_ranking,
                                   citizen_reports.COUNTRY_POPULATION_RANKING_SQL),
    "daily_line_counts": (citizen_reports.daily_line_counts, citizen_reports.DAILY_LINE_COUNTS_SQL),
    "citizen_duplicate_report": (citizen_reports.citizen_duplicate_report,
                                 citizen_reports.CITIZEN_DUPLICATE_REPORT_SQL),
    "population_by_city_column": (citizen_reports.population_by_city_column,
                                  citizen_reports.POPULATION_BY_CITY_COLUMN_SQL),
    "term_occurrences": (citizen_search.term_occurrences, citizen_search.TERM_OCCURRENCES_SQL),
    "term_stats_by_load_date": (citizen_search.term_stats_by_load_date, citizen_search.TERM_STATS_BY_LOAD_DATE_SQL),
    "order_status_counts": (orders.order_status_counts, orders.ORDER_STATUS_COUNTS_SQL),
    "orders_per_customer": (orders.orders_per_customer, orders.ORDERS_PER_CUSTOMER_SQL),
    "first_orders": (orders.first_orders, orders.FIRST_ORDERS_SQL),
    "order_warehouse_sync": (orders.order_warehouse_sync, orders.ORDER_WAREHOUSE_SYNC_SQL),
    "orders_by_day_status": (orders.orders_by_day_status, orders.ORDERS_BY_DAY_STATUS_SQL),
    "customer_order_summary": (orders.customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL),
    "late_order_versions": (orders.late_order_versions, orders.LATE_ORDER_VERSIONS_SQL),
    "open_order_changes": (order_changes.open_order_changes, order_changes.OPEN_ORDER_CHANGES_SQL),
    "process_resource_metrics": (processes.process_resource_metrics, processes.PROCESS_RESOURCE_METRICS_SQL),
    "top_memory_processes": (processes.top_memory_processes, processes.TOP_MEMORY_PROCESSES_SQL),
    "sample_arrival_lag": (processes.sample_arrival_lag, processes.SAMPLE_ARRIVAL_LAG_SQL),
}


def normalize(value):
    if isinstance(value, float):
        return round(value, 9 - int(math.floor(math.log10(abs(value)))) if value else 0)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def multiset(rows):
    out = {}
    for r in rows:
        key = tuple(normalize(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    got = query(spark, folder)
    expected = duck.execute(sql).fetchall()
    assert len(got.columns) == len(duck.description)
    assert multiset(tuple(r) for r in got.collect()) == multiset(expected)


def test_order_moves_match_sql(spark, folder, duck):
    got = orders.order_fulfilment_times(spark, folder)
    moves = got.select("from_status", "to_status", "moves", "mean_hours").collect()
    assert multiset(map(tuple, moves)) == multiset(duck.execute(orders.ORDER_FULFILMENT_MOVES_SQL).fetchall())
    assert all(0 <= r.median_hours <= r.p95_hours for r in got.collect())
