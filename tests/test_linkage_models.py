import datetime as dt

from pyspark.sql import functions as F

from lakeworks.operators.components import connected_components
from lakeworks.plans import models
from lakeworks.plans.citizen_linkage import cluster_ids


def test_components_of_chain_and_star(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (12, 11), (20, 20), (7, 30), (30, 6)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 12: 10, 6: 6, 7: 6, 30: 6}


def test_linkage_rules_on_made_up_records(spark):
    b = dt.date(1990, 1, 2)
    recs = [  # made-up people
        (100000000001, "Ana  Lima", b, "ana@x.test"),
        (100000000002, "ana lima", b, None),            # same name and birth date as 1
        (100000000003, "Bo", None, " ANA@X.TEST "),      # same email as 1
        (100000000004, "Bo", None, None),                # name without birth date: no link
        (100000000005, "Cy", b, "cy@x.test"),
        (100000000005, "Cy", b, "cy@x.test"),            # repeated line of 5
    ]
    df = spark.createDataFrame(recs, "id bigint, name string, birth_date date, email string")
    got = {r.id: (r.cluster_id, r.size) for r in cluster_ids(df).collect()}
    assert got == {100000000001: (100000000001, 3), 100000000002: (100000000001, 3),
                   100000000003: (100000000001, 3), 100000000004: (100000000004, 1),
                   100000000005: (100000000005, 1)}


def test_gender_follows_names_and_their_endings(spark):
    # Made-up names: those in -ina are women's and those in -ov are men's, but for one man named Katina.
    persons = [(f"{n}ina X", "Female") for n in ("Kar", "Mar", "Ther")] * 5 + [(f"Y, {n}OV", "m") for n in ("Pet", "Iv", "Bor")] * 5
    persons += [("katina z", "Male")] * 9 + [("Ghostina", "unknown"), (None, "Male"), (" ", "Female")]
    model = models.train_gender_model(spark.createDataFrame(persons, "name string, gender string"))
    rows = [("Marina", None), ("Katina", "-"), ("Zina Q", "Other"), ("Z, Lebov", ""), ("Zov", "F"), ("Marina", "Male"), (None, None)]
    records = spark.createDataFrame([("f", i, i, *r) for i, r in enumerate(rows)], "file_name string, line_no bigint, id bigint, name string, gender string")
    names = records.select(models.first_name(F.col("name")).alias("first_name"))
    filled = {r.line_no: (r.gender_filled, r.source) for r in models.fill_gender(records, models.score_names(names, model)).collect()}
    assert filled == {0: ("Female", "name"), 1: ("Male", "name"), 2: ("Female", "ending"), 3: ("Male", "ending"), 4: ("Female", "normalized"),
                      5: ("Male", "given"), 6: (None, "unknown")}


def test_gender_is_right_for_names_that_were_not_seen(spark, data_root):
    persons = spark.read.parquet(f"{data_root}/sf0.1/civil_register.parquet").withColumnRenamed("full_name", "name")
    found = {r.seen: r for r in models.gender_model_accuracy(persons, "person_id").collect()}
    assert all(found[seen].accuracy > found[seen].majority + 0.1 for seen in (0, 1, 3)), found


def test_cpu_anomalies_are_flagged(spark, scratch):
    base = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(200):  # made-up steady samples, then one spike on the last day
        rows.append((i, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, seconds=2), "h1", 1, "java",
                     ["java"], 0, 10, [50.0 + (i % 5), 50.0 + (i % 3)], 100 * 2 ** 20 + i * 1000, 8 * 2 ** 30))
    rows.append((999, base + dt.timedelta(hours=199, minutes=30), base + dt.timedelta(hours=199, minutes=31), "h1", 2,
                 "python", ["python"], 1, 5, [99.0, 99.0], 4 * 2 ** 30, 8 * 2 ** 30))
    spark.createDataFrame(rows, "sample_id bigint, sampled_at timestamp_ntz, received_at timestamp_ntz, host string, "
                                "pid int, name string, cmdline array<string>, cpu_num int, num_threads int, "
                                "cpu_per_core array<double>, rss_bytes bigint, total_bytes bigint") \
        .write.parquet(f"{scratch}/proc_samples.parquet")
    got = {r.sample_id: r for r in models.cpu_anomaly_model(spark, scratch).collect()}
    assert len(got) == 201
    assert got[999].anomalous and got[999].reason == "cpu+memory"
    assert sum(r.anomalous for r in got.values() if r.sampled_at.day >= 8) == 1
