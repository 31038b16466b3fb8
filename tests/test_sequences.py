"""Bucketed sequence operators against plain Python over the same rows.

The inputs put a large share of rows on one key, spread it over many days,
and include a null key and exact copies, as the poll log does.
"""

import datetime as dt
import random


from runlens.operators.intervals import gaps_between, merge_intervals, peak_overlap_per_day
from runlens.operators.sequences import running_agg, with_previous

T0 = dt.datetime(2025, 3, 1)


def make_rows(seed=1, n=800):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        ts = T0 + dt.timedelta(minutes=rng.randrange(60 * 24 * 9))
        rows.append((key, ts, i, rng.randrange(5)))
    rows += rows[:40]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long, v int").repartition(5)


def expected_previous(rows):
    seen = {}
    for k, ts, i, v in sorted(set(rows), key=lambda r: (str(r[0]), r[1], r[2])):
        seen.setdefault(k, []).append((ts, i, v))
    out = {}
    for k, seq in seen.items():
        prev = None
        for ts, i, v in seq:
            out[i] = prev
            prev = (ts, i, v)
    return out


def test_with_previous_matches_plain_order(spark):
    rows = make_rows()
    got = with_previous(frame(spark, rows), ["k"], "ts", "id", carry=["v"]).collect()
    exp = expected_previous(rows)
    assert len(got) == len(exp)
    for r in got:
        e = exp[r.id]
        assert (r.prev_ts, r.prev_id, r.prev_v) == (e if e else (None, None, None))


def test_running_sum_and_max(spark):
    rows = make_rows(seed=3)
    seq = with_previous(frame(spark, rows), ["k"], "ts", "id", carry=["v"])
    summed = running_agg(seq, ["k"], "ts", "id", "v", "s", how="sum")
    maxed = running_agg(summed, ["k"], "ts", "id", "v", "m", how="max", inclusive=False)
    got = {r.id: (r.s, r.m) for r in maxed.collect()}
    per_key = {}
    for k, ts, i, v in sorted(set(rows), key=lambda r: (str(r[0]), r[1], r[2])):
        per_key.setdefault(k, []).append((i, v))
    for k, seq_rows in per_key.items():
        total, best = 0, None
        for i, v in seq_rows:
            total += v
            assert got[i] == (total, best)
            best = v if best is None else max(best, v)


def brute_merge(intervals):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return out


def test_merge_intervals_and_gaps(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        w = "hot" if rng.random() < 0.5 else rng.choice(["x", "y"])
        s = T0 + dt.timedelta(hours=rng.randrange(24 * 20))
        rows.append((w, s, s + dt.timedelta(hours=rng.choice([1, 2, 6, 24]))))
    df = spark.createDataFrame(rows, "w string, start timestamp_ntz, end timestamp_ntz")
    merged = merge_intervals(df, ["w"])
    got = sorted((r.w, r.start, r.end) for r in merged.collect())
    exp = []
    for w in {r[0] for r in rows}:
        exp += [(w, s, e) for s, e in brute_merge([(r[1], r[2]) for r in rows if r[0] == w])]
    assert got == sorted(exp)
    gaps = sorted((r.w, r.gap_start, r.gap_end) for r in gaps_between(merged, ["w"]).collect())
    exp_gaps = []
    for w in {r[0] for r in rows}:
        m = brute_merge([(r[1], r[2]) for r in rows if r[0] == w])
        exp_gaps += [(w, a[1], b[0]) for a, b in zip(m, m[1:])]
    assert gaps == sorted(exp_gaps)


def test_peak_overlap_per_day(spark):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        s = T0 + dt.timedelta(minutes=rng.randrange(60 * 24 * 4))
        e = s + dt.timedelta(minutes=rng.choice([0, 5, 90, 60 * 30]))
        rows.append((rng.choice(["p", "q"]), f"r{i}", s, e))
    rows.append(("p", "touch1", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=6)))
    rows.append(("p", "touch2", T0 + dt.timedelta(hours=6), T0 + dt.timedelta(hours=7)))
    df = spark.createDataFrame(rows, "app string, run string, start timestamp_ntz, end timestamp_ntz")
    got = {(r.app, r.day): r.peak for r in peak_overlap_per_day(df, ["app"], "run").collect()}
    exp = {}
    for app in {r[0] for r in rows}:
        iv = [(r[2], r[3]) for r in rows if r[0] == app]
        days = {s.date() + dt.timedelta(days=d) for s, e in iv for d in range((e.date() - s.date()).days + 1)}
        for day in days:
            lo = dt.datetime.combine(day, dt.time())
            hi = lo + dt.timedelta(days=1)
            clipped = [(max(s, lo), min(e, hi)) for s, e in iv if s < hi and e >= lo]
            points = [p for c in clipped for p in c]
            exp[(app, day)] = max(sum(1 for s, e in clipped if s <= p <= e) for p in points)
    assert got == exp
