"""Comparing a Spark result with a DuckDB result row by row."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("records", "entities", "param_files", "peer_figures", "review_pairs", "reference_codes", "evidence",
          "scenario_requests", "orders", "customer", "nation")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def rows_equal(spark_df, con, sql, keys, rel=1e-6, abs_tol=1e-7):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_raw]
    if keys is None:
        from collections import Counter

        def canon(r):
            return tuple(round(x, 7) if isinstance(x, float) else x for x in r)
        gc, wc = Counter(map(canon, got)), Counter(map(canon, want))
        if gc != wc:
            diff = list((gc - wc).items())[:3], list((wc - gc).items())[:3]
            return [f"multisets differ: extra {diff[0]} missing {diff[1]}"]
        return []
    kidx = [cols.index(k) for k in keys]
    g = {tuple(r[i] for i in kidx): r for r in got}
    w = {tuple(r[i] for i in kidx): r for r in want}
    problems = []
    if len(g) != len(got):
        problems.append(f"duplicate keys in result: {len(got) - len(g)}")
    missing, extra = set(w) - set(g), set(g) - set(w)
    if missing:
        problems.append(f"{len(missing)} rows missing, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} rows extra, e.g. {sorted(extra, key=str)[:3]}")
    bad = 0
    for k in set(g) & set(w):
        for c, a, b in zip(cols, g[k], w[k]):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    ok = a is None and b is None
                else:
                    ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            elif isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
                ok = a == b
            else:
                ok = a == b
            if not ok:
                bad += 1
                if bad <= 5:
                    problems.append(f"key {k} column {c}: spark={a!r} sql={b!r}")
    if bad:
        problems.append(f"{bad} differing values")
    return problems
