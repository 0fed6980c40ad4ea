"""Reading sessions from restarted streams against a plain walk through all samples, and folded change logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lakeworks.streaming.common import fold_changes, folded_until, latest_entries, read_change_log, write_batch
from lakeworks.streaming.processes import SAMPLES_SCHEMA
from lakeworks.streaming.readers import read_sessions, reader_slot_stream


def plain_sessions(samples, gap):
    readers = {s.sample_id: s for s in samples if s.name == "python" and "read_file" in " ".join(c or "" for c in s.cmdline or [])}
    sessions = []
    for s in sorted(readers.values(), key=lambda s: (s.host, s.sampled_at)):
        if not sessions or sessions[-1][-1].host != s.host or s.sampled_at - sessions[-1][-1].sampled_at > gap:
            sessions.append([])
        sessions[-1].append(s)
    return sorted((own[0].host, own[0].sampled_at, own[-1].sampled_at, len(own), len({s.pid for s in own}), max(s.rss_bytes for s in own))
                  for own in sessions)


def stream_in_parts(spark, parts, scratch):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        reader_slot_stream(spark, f"{scratch}/landing", f"{scratch}/slots", f"{scratch}/ck", max_files_per_trigger=1)
    columns = ["host", "started_at", "ended_at", "samples", "processes", "peak_rss_bytes"]
    return sorted(map(tuple, read_sessions(spark, f"{scratch}/slots").select(*columns).collect()))


def test_sessions_equal_a_plain_walk_after_restarts(spark, odd_dir, scratch):
    samples = spark.read.parquet(f"{odd_dir}/proc_samples.parquet")
    late_first = [samples.where(F.pmod(F.xxhash64("sample_id"), F.lit(3)) == i) for i in (2, 0, 1)]
    expected = plain_sessions(samples.collect(), dt.timedelta(hours=1))
    assert expected and stream_in_parts(spark, [*late_first, samples.limit(50)], scratch) == expected


def test_a_late_sample_joins_sessions_and_the_gap_is_exact(spark, scratch):
    # Made-up samples, some before 1970 and some exactly one gap apart.
    hour, second = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    start = dt.datetime(1969, 12, 31, 22, 30)
    times = [start, start + hour, start + 2 * hour + second, start + 5 * hour, start + 6.5 * hour]
    row = lambda i, t: (i, t, t, "h", i % 2, "python", ["python", "read_file"], 0, 1, None, 10 * i, 100)
    rows = [row(i, t) for i, t in enumerate(times)]
    random.Random(1).shuffle(rows)
    frame = lambda rows: spark.createDataFrame(rows, SAMPLES_SCHEMA)
    found = stream_in_parts(spark, [frame(rows), frame([row(9, start + 5.75 * hour)])], scratch)
    assert found == [("h", times[0], times[1], 2, 2, 10), ("h", times[2], times[2], 1, 1, 20), ("h", times[3], times[4], 3, 2, 90)]


def test_folding_a_log_changes_no_entry(spark, scratch):
    log, schema = f"{scratch}/log", "k int, v int"
    entries = lambda: sorted(map(tuple, latest_entries(read_change_log(spark, log, schema), ["k"], ["v"]).collect()))
    for batch in range(4):
        write_batch(spark.createDataFrame([(k, 10 * batch + k) for k in range(batch, 5)], schema), log, batch)
    before = entries()
    fold_changes(spark, log, schema, ["k"], after_batches=5)
    assert folded_until(spark, log) == -1
    fold_changes(spark, log, schema, ["k"], after_batches=4)
    assert folded_until(spark, log) == 3 and entries() == before
    write_batch(spark.createDataFrame([(0, 99)], schema), log, 4)
    assert entries() == [(0, 99), *before[1:]]
