"""Jobs on clean, empty or damaged input. All rows and files are made up for these tests."""

import datetime as dt
import io
import zipfile

from lakeworks.plans import citizen_lake, citizen_reports, daily_jobs, orders
from lakeworks.sinks.files import read_csv, write_csv

LINES = "file_name string, line_no bigint, load_date date, value string"
DAY = dt.date(2026, 6, 1)


def citizen(number, gender="Female"):
    return f"{number:012d},A B,1990-01-02,{gender},France,Lyon,a{number}@x.org,cook,2026-06-01 10:00:00"


def land(spark, folder, values, name="citizen_lines"):
    rows = [("f.csv", i + 1, DAY, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_no_rejected_lines(spark, scratch):
    land(spark, scratch, [citizen(1), citizen(2)])
    assert citizen_lake.citizen_quarantine_report(spark, scratch).count() == 0


def test_no_broken_orders(spark, scratch, small_dir):
    extract = spark.read.parquet(f"{small_dir}/order_extract.parquet")
    extract.limit(0).write.parquet(f"{scratch}/order_extract.parquet")
    assert orders.order_extract_validation(spark, scratch).count() == 0


def test_line_breaks_survive_csv(spark, scratch):
    values = ["a\nb", "c\r\nd", "e\rf", "", None, 'g"h']
    rows = list(enumerate(values))
    write_csv(spark.createDataFrame(rows, "i int, v string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", "i int, v string").collect())) == rows


def package(**parts):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name.replace("_", "/") + ".xml", text)
    return data.getvalue()


def test_rerun_of_a_day_leaves_no_old_rows(spark, scratch):
    land(spark, scratch, [citizen(1), citizen(2)])
    daily_jobs.run_daily_population(spark, scratch, DAY, f"{scratch}/warehouse")
    top = f"{scratch}/warehouse/{daily_jobs.TOP_FEMALE_TABLE}"
    assert spark.read.parquet(top).count() == 1
    land(spark, scratch, [citizen(1, "Male")])
    daily_jobs.run_daily_population(spark, scratch, DAY, f"{scratch}/warehouse")
    assert spark.read.schema("country string, load_date date").parquet(top).count() == 0


def test_a_line_is_parsed_once(spark, small_dir):
    plan = citizen_reports.population_by_country(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1
