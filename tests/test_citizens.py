import collections
import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeworks.functions.csvline import csv_fields, raw_field
from lakeworks.plans import citizen_lake, citizen_reports, citizen_search
from lakeworks.plans.citizen_records import citizen_records, classify_lines
from tests import plain_python as pp


@pytest.fixture(scope="module")
def odd_lines(odd_dir):
    df = pd.read_parquet(f"{odd_dir}/citizen_lines.parquet")
    return list(zip(df.file_name, df.line_no, df.load_date, df.value))


@pytest.fixture(scope="module")
def odd_data(odd_lines):
    return pp.data_rows(odd_lines)


def rows(df):
    return pp.multiset(tuple(r) for r in df.collect())


def test_csv_fields_match_python_csv(spark):
    # made-up lines covering quoting corner cases
    values = ["", ",a", "a,,b", '"a,b",c', 'x,"say ""hi""",z', '"",', '1,"open', 'a"b,c', '"a"b,c',
              " lead , trail ", "only"]
    got = {r.v: r.f for r in spark.createDataFrame([(v,) for v in values], "v string")
           .select("v", csv_fields("v").alias("f")).collect()}
    for v in values:
        kind, fields = pp.classify(v)
        assert got[v] == (None if kind == "unparsable" else fields), v


def test_raw_field_ignores_quotes(spark):
    df = spark.createDataFrame([('1,"a, b"',), ("a,b",)], "value string")
    out = [tuple(r) for r in df.select(raw_field("value", 1), raw_field("value", 4)).collect()]
    assert out == [('"a', None), ("b", None)]


def test_classification_matches_plain_python(spark, odd_dir, odd_lines):
    cls = classify_lines(spark.read.parquet(f"{odd_dir}/citizen_lines.parquet"))
    got = {(r.file_name, r.line_no): (r.is_header, r.is_data) for r in cls.collect()}
    for f, n, _, v in odd_lines:
        kind, _ = pp.classify(v)
        assert got[(f, n)] == (kind == "header", kind == "data"), v


def test_typed_records_match(spark, odd_dir, odd_data):
    recs = citizen_records(spark.read.parquet(f"{odd_dir}/citizen_lines.parquet"))
    cols = ["file_name", "line_no", "id", "name", "birth_date", "gender", "country", "city", "email",
            "occupation", "updated_at"]
    assert rows(recs.select(*cols)) == pp.multiset(tuple(d[c] for c in cols) for d in odd_data)


def test_population_by_country(spark, odd_dir, odd_data):
    exp = collections.Counter(d["country"] for d in odd_data)
    got = {r.country: r.population for r in citizen_reports.population_by_country(spark, odd_dir).collect()}
    assert got == dict(exp)
    assert sum(got.values()) == len(odd_data)


def test_raw_reports(spark, odd_dir, odd_lines):
    raw = [x for x in odd_lines if x[3] != pp.HEADER]
    fem = collections.Counter(pp.raw_field(v, 4) for *_, v in raw if pp.raw_field(v, 3) == "Female")
    got = {r.country: r.females for r in citizen_reports.females_by_country(spark, odd_dir).collect()}
    assert got == dict(fem)
    pop = collections.Counter(pp.raw_field(v, 4) for *_, v in raw)
    got = {r.field_value: r.population for r in citizen_reports.population_by_country_raw(spark, odd_dir).collect()}
    assert got == dict(pop)
    top = sorted(fem.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    got = [(r["rank"], r.country, r.females) for r in citizen_reports.top10_female_countries(spark, odd_dir).collect()]
    assert sorted(got) == [(i + 1, c, n) for i, (c, n) in enumerate(top)]
    french = sum(1 for *_, v in raw if pp.raw_field(v, 4) == "French")
    assert citizen_reports.french_citizen_count(spark, odd_dir).first().matches == french
    strip = citizen_reports.citizen_header_strip(spark, odd_dir)
    assert strip.count() == len(raw)
    field = rows(citizen_reports.citizen_field_extract(spark, odd_dir, index=4))
    assert field == pp.multiset((f, n, pp.raw_field(v, 4)) for f, n, _, v in raw)


def test_empty_input_gives_zero_and_no_groups(spark, scratch):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, load_date date, value string")
    empty.write.parquet(f"{scratch}/citizen_lines.parquet")
    assert citizen_reports.population_by_country(spark, scratch).count() == 0
    assert citizen_reports.french_citizen_count(spark, scratch).first().matches == 0
    assert citizen_search.term_occurrences(spark, scratch).first().total_rows == 0


def test_daily_line_counts_law(spark, odd_dir, odd_lines):
    got = citizen_reports.daily_line_counts(spark, odd_dir).collect()
    per_file = collections.Counter(f for f, *_ in odd_lines)
    assert {r.file_name: r.lines for r in got} == dict(per_file)
    for r in got:
        assert r.lines == r.header_lines + r.data_lines + r.bad_lines


def test_quarantine_reasons(spark, odd_dir, odd_lines, scratch):
    exp = []
    for f, n, _, v in odd_lines:
        kind, fields = pp.classify(v)
        if kind in ("header", "data"):
            continue
        exp.append((f, n, v, kind, len(fields) if kind in ("field_count", "bad_id") else None))
    got = citizen_lake.citizen_quarantine_report(spark, odd_dir, target=f"{scratch}/q")
    assert rows(got) == pp.multiset(exp)


def test_duplicate_report(spark, odd_dir, odd_data):
    by_id = collections.defaultdict(list)
    for d in sorted(odd_data, key=lambda d: (d["load_date"], d["file_name"], d["line_no"])):
        by_id[d["id"]].append(d)
    exp = []
    for i, ds in by_id.items():
        if len(ds) < 2:
            continue
        seen, copies = set(), 0
        for d in ds:
            copies += d["value"] in seen
            seen.add(d["value"])
        days = {d["load_date"] for d in ds}
        exp.append((i, len(ds), copies, len(seen), len(days), min(days), max(days)))
    assert rows(citizen_reports.citizen_duplicate_report(spark, odd_dir)) == pp.multiset(exp)


def _current(odd_data):
    best = {}
    for d in odd_data:
        key = (d["updated_at"] is not None, d["updated_at"] or dt.datetime.min, d["load_date"], d["file_name"],
               d["line_no"])
        if d["id"] not in best or key > best[d["id"]][0]:
            best[d["id"]] = (key, d)
    return {i: d for i, (_, d) in best.items()}


def test_latest_snapshot(spark, odd_dir, odd_data, scratch):
    cur = _current(odd_data)
    fields = citizen_lake.VERSION_FIELDS
    versions = collections.defaultdict(set)
    days = collections.defaultdict(list)
    for d in odd_data:
        versions[d["id"]].add(tuple(d[c] for c in fields))
        days[d["id"]].append(d["load_date"])
    exp = [(i, *[d[c] for c in fields], len(versions[i]), min(days[i]), max(days[i])) for i, d in cur.items()]
    got = citizen_lake.citizen_latest_snapshot(spark, odd_dir, state_root=f"{scratch}/state")
    assert rows(got) == pp.multiset(exp)


def test_snapshot_merged_day_by_day_equals_whole(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/citizen_lines.parquet")
    whole = citizen_lake.citizen_latest_snapshot(spark, small_dir, state_root=f"{scratch}/whole")
    days = sorted(r[0] for r in lines.select("load_date").distinct().collect())
    root = f"{scratch}/daily"
    for day in days:
        state = citizen_lake.upsert_citizen_lines(spark, root, lines.where(F.col("load_date") == day))
    assert rows(citizen_lake.snapshot_view(state)) == rows(whole)
    again = citizen_lake.upsert_citizen_lines(spark, root, lines.where(F.col("load_date") == days[len(days) // 2]))
    assert rows(citizen_lake.snapshot_view(again)) == rows(whole)


def test_scd2_history(spark, odd_dir, odd_data, scratch):
    chosen = {}
    for d in odd_data:
        if d["updated_at"] is None:
            continue
        k = (d["id"], d["updated_at"])
        order = (d["load_date"], d["file_name"], d["line_no"])
        if k not in chosen or order > chosen[k][0]:
            chosen[k] = (order, d)
    per_id = collections.defaultdict(list)
    for (i, ts), (_, d) in chosen.items():
        per_id[i].append((ts, d))
    exp = []
    for i, vs in per_id.items():
        vs.sort(key=lambda x: x[0])
        for j, (ts, d) in enumerate(vs):
            nxt = vs[j + 1][0] if j + 1 < len(vs) else None
            exp.append((i, ts, nxt, nxt is None, d["name"], d["gender"], d["country"], d["city"], d["occupation"]))
    got = citizen_lake.citizen_scd2_history(spark, odd_dir, target=f"{scratch}/h")
    assert rows(got) == pp.multiset(exp)


@pytest.mark.parametrize("upsert, fold", [(citizen_lake.upsert_citizen_lines, citizen_lake.fold_citizen_versions),
                                          (citizen_lake.upsert_history_lines, citizen_lake.fold_history)])
def test_a_day_writes_its_own_folder_and_folding_changes_no_row(spark, small_dir, scratch, upsert, fold):
    lines = spark.read.parquet(f"{small_dir}/citizen_lines.parquet")
    days = sorted(r[0] for r in lines.select("load_date").distinct().collect())
    files = lambda: {p for p in Path(scratch).rglob("*.parquet")}
    upsert(spark, scratch, lines.where(F.col("load_date") < days[3]))
    before = files()
    state = rows(upsert(spark, scratch, lines.where(F.col("load_date") == days[3])))
    assert before < files() and all(f"day={days[3]}" in str(p) for p in files() - before)
    fold(spark, scratch)
    assert rows(upsert(spark, scratch, lines.where(F.col("load_date") == days[1]))) == state
    assert rows(upsert(spark, f"{scratch}/whole", lines.where(F.col("load_date") <= days[3]))) == state


def test_daily_population_change(spark, odd_dir, odd_data):
    cur = _current(odd_data)
    first = {}
    for d in odd_data:
        first[d["id"]] = min(first.get(d["id"], d["load_date"]), d["load_date"])
    dates = sorted({d["load_date"] for d in odd_data})
    countries = {d["country"] for d in cur.values()}
    new = collections.Counter((cur[i]["country"], first[i]) for i in cur)
    exp = []
    for c in countries:
        run = 0
        for day in dates:
            run += new[(c, day)]
            exp.append((c, day, new[(c, day)], run))
    assert rows(citizen_lake.daily_population_change(spark, odd_dir)) == pp.multiset(exp)


def test_age_distribution(spark, odd_dir, odd_data):
    ref = dt.date(2026, 7, 1)
    exp = collections.Counter()
    for d in _current(odd_data).values():
        b = d["birth_date"]
        band = None
        if b is not None:
            age = ref.year - b.year - ((ref.month, ref.day) < (b.month, b.day))
            band = None if age < 0 else age // 10 * 10
        exp[(d["country"], band)] += 1
    got = {(r.country, r.band): r.citizens for r in citizen_lake.age_distribution_by_country(spark, odd_dir).collect()}
    assert got == dict(exp)


def test_normalized_population(spark, odd_dir, odd_data):
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    groups = collections.defaultdict(collections.Counter)
    for d in odd_data:
        c = d["country"]
        key = (c.strip(ws).lower() or None) if c is not None else None
        groups[key][c] += 1
    got = {r.country_key: (r.display, r.population, r.variants)
           for r in citizen_reports.population_by_country_normalized(spark, odd_dir).collect()}
    for key, spell in groups.items():
        named = sorted(((k, v) for k, v in spell.items() if k is not None), key=lambda kv: (-kv[1], kv[0]))
        disp = named[0][0] if named else None
        assert got[key] == (disp, sum(spell.values()), len([s for s in spell if s is not None])), key
    assert set(got) == set(groups)


def test_ranking_and_city_counts(spark, odd_dir, odd_data):
    pop = collections.Counter(d["country"] for d in odd_data)
    ranked = sorted(pop.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    got = sorted((r["rank"], r.country, r.population)
                 for r in citizen_reports.country_population_ranking(spark, odd_dir).collect())
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(ranked)]
    city = collections.Counter(d["city"] for d in odd_data if d["city"] is not None)
    got = {r.value: r.population for r in citizen_reports.population_by_city_column(spark, odd_dir).collect()}
    assert got == dict(city)


def test_regex_filter_and_features(spark, odd_dir, odd_data):
    import re
    exp = [(d["file_name"], d["line_no"], d["name"]) for d in odd_data
           if d["name"] is not None and any(m.group(0) for m in re.finditer("fren.h", d["name"].lower()))]
    assert rows(citizen_reports.citizen_regex_filter(spark, odd_dir)) == pp.multiset(exp)
    feats = {(r.file_name, r.line_no): r for r in citizen_search.name_text_features(spark, odd_dir).collect()}
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    for d in odd_data:
        r = feats[(d["file_name"], d["line_no"])]
        n = d["name"]
        if n is None:
            assert (r.lowered, r.stripped, r.length, r.has_term, r.occurrences, r.first_match) == (None,) * 6
            continue
        m = re.search("fren.h", n.lower())
        assert (r.lowered, r.stripped, r.length, r.has_term, r.occurrences, r.first_match) == (
            n.lower(), n.strip(ws), len(n), "french" in n.lower(), n.lower().count("french"),
            m.group(0) if m else "")


def test_term_counts(spark, odd_dir, odd_data, odd_lines):
    def occ(s):
        return (s or "").lower().count("french")
    total = len(odd_data)
    o = sum(occ(d["name"]) + occ(d["country"]) for d in odd_data)
    hits = {c: sum(1 for d in odd_data if occ(d[c]) > 0) for c in ("name", "country")}
    r = citizen_search.term_occurrences(spark, odd_dir).first()
    assert (r.total_rows, r.occurrences) == (total, o)
    cells = {x.column: (x.total_rows, x.hits) for x in citizen_search.term_cell_hits(spark, odd_dir).collect()}
    assert cells == {"name": (total, hits["name"]), "country": (total, hits["country"]),
                     "*": (total, hits["name"] + hits["country"])}
    per_day = collections.defaultdict(lambda: [0, 0, 0])
    for d in odd_data:
        s = per_day[d["load_date"]]
        s[0] += 1
        s[1] += occ(d["name"]) + occ(d["country"])
        s[2] += (occ(d["name"]) > 0) + (occ(d["country"]) > 0)
    got = {r.load_date: [r.rows, r.occurrences, r.cell_hits]
           for r in citizen_search.term_stats_by_load_date(spark, odd_dir).collect()}
    assert got == dict(per_day)
    fields = [pp.classify(v)[1] for *_, v in odd_lines if pp.classify(v)[0] == "data"]
    allc = {c: sum(1 for f in fields if "french" in f[i].lower()) for i, c in enumerate(pp.COLUMNS)}
    allc["total"] = sum(allc.values())
    got = {r.column: r.hits for r in citizen_search.term_hits_all_columns(spark, odd_dir).collect()}
    assert got == allc
    rep = citizen_lake.citizen_term_report(spark, odd_dir).first()
    rows_hit = sum(1 for d in odd_data if occ(d["name"]) + occ(d["country"]) > 0)
    assert (rep.total_rows, rep.occurrences, rep.cell_hits, rep.rows_hit) == (
        total, o, hits["name"] + hits["country"], rows_hit)
    assert rep.rows_hit <= rep.cell_hits <= rep.occurrences


def test_term_occurrence_edge_cases(spark):
    from lakeworks.operators.search import term_cell_hits, term_occurrences
    # made-up cells for the counting rules
    df = spark.createDataFrame([("French FRENCH", "French Guiana"), (None, "Frenchtown")], "name string, country string")
    assert term_occurrences(df, ["name", "country"], "french").first().occurrences == 4
    hits = {r.column: r.hits for r in term_cell_hits(df, ["name", "country"], "french").collect()}
    assert hits == {"name": 1, "country": 2, "*": 3}
    lit = spark.createDataFrame([("aaaa", "abc")], "a string, b string")
    assert term_occurrences(lit, ["a"], "aa").first().occurrences == 2
    assert term_occurrences(lit, ["b"], "a.c").first().occurrences == 0


def test_batches_union(spark, odd_dir, odd_data):
    days = sorted({d["load_date"] for d in odd_data})
    exp = [(days.index(d["load_date"]) + 1, d["file_name"], d["line_no"], d["id"], d["name"], d["country"])
           for d in odd_data]
    assert rows(citizen_lake.citizen_batches_union(spark, odd_dir)) == pp.multiset(exp)


def test_approx_distinct_and_sample(spark, odd_dir, odd_data):
    ids = collections.defaultdict(set)
    for d in odd_data:
        ids[d["country"]].add(d["id"])
    for r in citizen_reports.approx_distinct_citizens_by_country(spark, odd_dir).collect():
        exact = len(ids[r.country])
        assert abs(r.citizens - exact) <= 0.05 * exact
    shares = citizen_reports.sampled_country_shares(spark, odd_dir, fraction=0.5, seed=7).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-9
    n = len(odd_data)
    pop = collections.Counter(d["country"] for d in odd_data)
    for r in shares:
        p = pop[r.country] / n
        assert abs(r.share - p) <= 4 * (p * (1 - p) / (0.5 * n)) ** 0.5 + 1 / (0.5 * n)


def test_schema_describe(spark, small_dir):
    got = [(r.position, r.name, r.type, r.nullable) for r in
           citizen_lake.citizen_schema_describe(spark, small_dir).orderBy("position").collect()]
    assert [g[1] for g in got] == ["file_name", "line_no", "load_date", "id", "name", "birth_date", "gender",
                                   "country", "city", "email", "occupation", "updated_at"]
    assert got[3] == (4, "id", "bigint", False)
    assert got[11] == (12, "updated_at", "timestamp_ntz", True)


def test_history_upserted_day_by_day_equals_whole(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/citizen_lines.parquet")
    whole = citizen_lake.citizen_scd2_history(spark, small_dir, target=f"{scratch}/whole")
    days = sorted(r[0] for r in lines.select("load_date").distinct().collect())
    root = f"{scratch}/daily"
    for day in days[::-1]:
        hist = citizen_lake.upsert_history_lines(spark, root, lines.where(F.col("load_date") == day))
    cols = ["id", "valid_from", "valid_to", "is_current", *citizen_lake.HISTORY_FIELDS]
    assert rows(hist.select(*cols)) == rows(whole)
    again = citizen_lake.upsert_history_lines(spark, root, lines.where(F.col("load_date") == days[0]))
    assert rows(again.select(*cols)) == rows(whole)
