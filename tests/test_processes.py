import collections
import math

import pandas as pd
import pytest

from lakeworks.plans import processes
from tests import plain_python as pp


@pytest.fixture(scope="module")
def samples(odd_dir):
    df = pd.read_parquet(f"{odd_dir}/proc_samples.parquet")
    out = []
    for r in df.to_dict("records"):
        for k in ("cmdline", "cpu_per_core"):
            r[k] = None if r[k] is None else list(r[k])
        r["sampled_at"] = r["sampled_at"].to_pydatetime()
        r["received_at"] = r["received_at"].to_pydatetime()
        out.append(r)
    return out


def unique(samples):
    seen = {}
    for s in samples:
        seen.setdefault(s["sample_id"], s)
    return list(seen.values())


def cpu_mean(arr):
    return sum(arr) / len(arr) if arr else None


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def classify(s):
    cmd = s["cmdline"] or []
    joined = " ".join(x for x in cmd if x is not None)
    if s["name"] == "python" and "read_file" in joined:
        files = [x for x in cmd if x is not None and (".txt" in x or ".csv" in x or ".log" in x)]
        return "read", files[0] if files else "N/A"
    if s["name"] == "psql":
        return "sql", "N/A"
    return None, None


def test_monitor_log(spark, odd_dir, samples, scratch):
    got = processes.process_monitor_log(spark, odd_dir, log_path=f"{scratch}/log").collect()
    blocks = pd.read_parquet(f"{odd_dir}/hdfs_blocks.parquet").groupby("path")["length"].sum()
    exp = []
    for s in samples:
        kind, file = classify(s)
        if kind is None:
            continue
        block = "N/A" if kind == "sql" else "Không áp dụng block"
        if "hdfs://" in file:
            block = str(blocks[file]) if file in blocks else "Không phải HDFS hoặc không thể lấy block"
        exp.append((s["sampled_at"].strftime("%Y-%m-%d %H:%M:%S"), s["name"],
                    "Đang đọc file lớn" if kind == "read" else "Đang chạy lệnh SQL", s["pid"], s["cpu_num"],
                    s["num_threads"], tuple(s["cpu_per_core"]) if s["cpu_per_core"] is not None else None,
                    s["rss_bytes"] / 1048576, cpu_mean(s["cpu_per_core"]), 100 * s["rss_bytes"] / s["total_bytes"],
                    file, block))
    got = [(*r[:6], tuple(r[6]) if r[6] is not None else None, *r[7:]) for r in got]
    assert pp.multiset(got) == pp.multiset(exp)


def test_monitor_log_appends(spark, small_dir, scratch):
    log = f"{scratch}/log"
    once = processes.process_monitor_log(spark, small_dir, log_path=log).count()
    twice = processes.process_monitor_log(spark, small_dir, log_path=log).count()
    assert twice == 2 * once


def test_resource_metrics_and_dedup(spark, odd_dir, samples):
    u = unique(samples)
    got = {r.sample_id: r for r in processes.process_resource_metrics(spark, odd_dir).collect()}
    assert set(got) == {s["sample_id"] for s in u}
    for s in u:
        r = got[s["sample_id"]]
        assert r.ts_text == s["sampled_at"].strftime("%Y-%m-%d %H:%M:%S")
        assert close(r.rss_mib, s["rss_bytes"] / 1048576)
        assert close(r.mem_pct, 100 * s["rss_bytes"] / s["total_bytes"])
        assert close(r.cpu_mean, cpu_mean(s["cpu_per_core"]))
    copies = collections.Counter(s["sample_id"] for s in samples)
    dd = {r.sample_id: r for r in processes.process_sample_dedup(spark, odd_dir).collect()}
    assert {k: v.copies for k, v in dd.items()} == dict(copies)


def test_file_reads_and_lag(spark, odd_dir, samples):
    groups = collections.defaultdict(list)
    for s in unique(samples):
        kind, file = classify(s)
        if kind == "read":
            groups[(s["host"], file)].append(s)
    exp = [(h, f, len(v), len({s["pid"] for s in v}), "hdfs://" in f, min(s["sampled_at"] for s in v),
            max(s["sampled_at"] for s in v)) for (h, f), v in groups.items()]
    assert pp.multiset(tuple(r) for r in processes.file_reads_by_host(spark, odd_dir).collect()) == pp.multiset(exp)
    lag = collections.defaultdict(list)
    for s in unique(samples):
        lag[(s["host"], s["sampled_at"].date())].append((s["received_at"] - s["sampled_at"]).total_seconds())
    got = {(r.host, r.day): (r.samples, r.lag_max_s, r.late_samples)
           for r in processes.sample_arrival_lag(spark, odd_dir).collect()}
    assert set(got) == set(lag)
    for k, v in lag.items():
        assert got[k][0] == len(v) and math.isclose(got[k][1], max(v)) and got[k][2] == sum(x > 600 for x in v)


def test_top_memory_and_quantiles(spark, odd_dir, samples):
    per = collections.defaultdict(lambda: [0, set()])
    for s in samples:
        p = per[(s["host"], s["name"])]
        p[0] = max(p[0], s["rss_bytes"])
        p[1].add(s["sample_id"])
    exp = []
    for host in {h for h, _ in per}:
        names = sorted(((n, v) for (h, n), v in per.items() if h == host), key=lambda x: (-x[1][0], x[0]))[:5]
        exp += [(host, i + 1, n, v[0], len(v[1])) for i, (n, v) in enumerate(names)]
    got = pp.multiset(tuple(r) for r in processes.top_memory_processes(spark, odd_dir).collect())
    assert got == pp.multiset(exp)
    by_host = collections.defaultdict(list)
    for s in unique(samples):
        by_host[s["host"]].append(s["rss_bytes"])
    for r in processes.approx_rss_quantiles_by_host(spark, odd_dir).collect():
        vals = sorted(by_host[r.host])
        n = len(vals)
        assert r.samples == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(0.01 * n, 1)
