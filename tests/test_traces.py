from keelson.operators import traces
from keelson.sources.tables import read_table


def _union_length(intervals):
    total, cur_s, cur_e, gaps = 0, None, None, 0
    for s, e in sorted(intervals):
        if cur_e is None or s > cur_e:
            if cur_e is not None:
                total += cur_e - cur_s
                gaps += 1
            cur_s, cur_e = s, e
        else:
            cur_e = max(cur_e, e)
    return total + (cur_e - cur_s), gaps


def test_utilisation_equals_direct_interval_union(spark, sf):
    spans = read_table(spark, sf, "spans")
    got = {(r["run_id"], r["rank"], r["stream"]): (r["busy_us"], r["gaps"]) for r in traces.stream_utilisation(spans).collect()}
    rows = spans.distinct().where("ph = 'X' AND dur_us >= 0").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["run_id"], r["rank"], r["stream"]), []).append((r["ts_us"], r["ts_us"] + r["dur_us"]))
    expected = {k: _union_length(v) for k, v in groups.items()}
    assert got == expected


def test_overlap_equals_direct_intersection(spark, sf):
    spans = read_table(spark, sf, "spans")
    got = {(r["run_id"], r["rank"], r["ts_us"]): r["overlap_us"] for r in traces.interval_overlap(spans).collect()}
    rows = spans.distinct().where("ph = 'X' AND dur_us >= 0").collect()
    for (run, rank, ts), ov in got.items():
        comm = [r for r in rows if r["run_id"] == run and r["rank"] == rank and r["ts_us"] == ts and r["name"] == "nccl:all_reduce"][0]
        a, b = comm["ts_us"], comm["ts_us"] + comm["dur_us"]
        kernels = [(max(a, r["ts_us"]), min(b, r["ts_us"] + r["dur_us"])) for r in rows
                   if r["run_id"] == run and r["rank"] == rank and r["stream"] == "gpu:7" and r["cat"] == "kernel"]
        clipped = [(s, e) for s, e in kernels if e > s]
        expected = _union_length(clipped)[0] if clipped else 0
        assert ov == expected
