import collections

from pyspark.sql import functions as F

from lakeworks.plans import citizen_reports, orders, texts
from lakeworks.plans.processes import MIB
from lakeworks.streaming import citizens, orders as order_streams, processes as process_streams, words
from tests import plain_python as pp


def land_in_parts(df, folder, key, parts=4):
    """Append the rows to ``folder`` as one file group per key bucket; returns the buckets in order."""
    buckets = [F.pmod(F.xxhash64(key), F.lit(parts)) == i for i in range(parts)]
    return [(lambda cond=cond: df.where(cond).coalesce(1).write.mode("append").parquet(folder)) for cond in buckets]


def rows(df):
    return pp.multiset(tuple(r) for r in df.collect())


def test_population_stream_restarts(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/citizen_lines.parquet")
    landing, changes, ck = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ck"
    writers = land_in_parts(lines, landing, "file_name")
    for w in writers[:2]:
        w()
    citizens.population_stream(spark, landing, changes, ck, max_files_per_trigger=1)
    for w in writers[2:]:
        w()
    citizens.population_stream(spark, landing, changes, ck, max_files_per_trigger=1)
    citizens.population_stream(spark, landing, changes, ck, max_files_per_trigger=1)
    got = {r.country: (r.population, r.females) for r in citizens.read_population(spark, changes).collect()}
    pop = {r.country: r.population for r in citizen_reports.population_by_country(spark, odd_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == pop
    recs = pp.data_rows(tuple(r) for r in lines.select("file_name", "line_no", "load_date", "value").collect())
    fem = collections.Counter(d["country"] for d in recs if d["gender"] == "Female")
    assert all(got[c][1] == fem.get(c, 0) for c in got)


def test_ingest_stream_restart_adds_nothing_twice(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/citizen_lines.parquet")
    landing, lake, quarantine, ck = (f"{scratch}/{n}" for n in ("landing", "lake", "q", "ck"))
    writers = land_in_parts(lines, landing, "load_date", parts=3)
    writers[0]()
    citizens.ingest_citizen_stream(spark, landing, lake, quarantine, ck, max_files_per_trigger=1)
    for w in writers[1:]:
        w()
    citizens.ingest_citizen_stream(spark, landing, lake, quarantine, ck, max_files_per_trigger=1)
    citizens.ingest_citizen_stream(spark, landing, lake, quarantine, ck)
    got = citizens.read_citizen_lake(spark, lake)
    from lakeworks.plans.citizen_records import RECORD_COLUMNS, citizen_records
    assert rows(got) == rows(citizen_records(lines).select(*RECORD_COLUMNS))
    bad = spark.read.parquet(quarantine)
    assert bad.count() == citizen_reports.rejected_lines(lines).count()


def test_word_count_stream_equals_batch(spark, odd_dir, scratch):
    files = spark.read.parquet(f"{odd_dir}/text_files.parquet")
    landing, changes, ck = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ck"
    writers = land_in_parts(files, landing, "file_id", parts=2)
    writers[0]()
    words.word_count_stream(spark, landing, changes, ck)
    writers[1]()
    words.word_count_stream(spark, landing, changes, ck)
    words.word_count_stream(spark, landing, changes, ck)
    batch = texts.text_word_count(spark, odd_dir, target=f"{scratch}/wc")
    assert rows(words.read_word_counts(spark, changes)) == rows(batch.select("word", "count"))


def test_order_upsert_stream_equals_sync(spark, odd_dir, scratch):
    ext = spark.read.parquet(f"{odd_dir}/order_extract.parquet")
    landing, changes, ck = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ck"
    days = sorted(r[0] for r in ext.select("load_date").distinct().collect())
    half = days[len(days) // 2]
    # the later days land first: an older version must never replace a newer one
    ext.where(F.col("load_date") > half).write.mode("append").parquet(landing)
    order_streams.order_upsert_stream(spark, landing, changes, ck, max_files_per_trigger=1)
    ext.where(F.col("load_date") <= half).write.mode("append").parquet(landing)
    order_streams.order_upsert_stream(spark, landing, changes, ck, max_files_per_trigger=1)
    order_streams.order_upsert_stream(spark, landing, changes, ck)
    sync = orders.current_orders(ext).select("order_id", "customer_id", "order_date", "order_status", "updated_at")
    assert rows(order_streams.read_current_orders(spark, changes)) == rows(sync)


def test_host_windows_stream(spark, odd_dir, scratch):
    samples = spark.read.parquet(f"{odd_dir}/proc_samples.parquet")
    landing, partials, ck = f"{scratch}/landing", f"{scratch}/partials", f"{scratch}/ck"
    cut = samples.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    # the newer half lands first: samples that arrive late must still count
    samples.where(F.col("received_at") > cut).write.mode("append").parquet(landing)
    process_streams.host_window_stream(spark, landing, partials, ck)
    samples.where(F.col("received_at") <= cut).write.mode("append").parquet(landing)
    process_streams.host_window_stream(spark, landing, partials, ck)
    process_streams.host_window_stream(spark, landing, partials, ck)
    got = {(r.host, r.window_start): r for r in process_streams.read_host_windows(spark, partials).collect()}
    uniq = {}
    for s in samples.collect():
        uniq.setdefault(s.sample_id, s)
    groups = collections.defaultdict(list)
    for s in uniq.values():
        ts = s.sampled_at
        start = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        groups[(s.host, start)].append(s)
    assert set(got) == set(groups)
    for k, ss in groups.items():
        r = got[k]
        cpus = [sum(s.cpu_per_core) / len(s.cpu_per_core) for s in ss if s.cpu_per_core]
        assert r.samples == len(ss)
        assert (r.cpu_mean is None) == (not cpus)
        if cpus:
            assert abs(r.cpu_mean - sum(cpus) / len(cpus)) < 1e-9
        assert r.rss_max_mib == max(s.rss_bytes for s in ss) / MIB
        assert (r.window_end - r.window_start).total_seconds() == 300
