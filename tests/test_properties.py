"""Properties on random ledgers, checked against plain-Python brute force.

Random ledgers mix NULL keys, undated and impossible-date files, repeats
inside one file and changed copies; every row is made up by the generator.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ledgerqc.operators import copies, dedupe, duplicates

FILES = ["2024-01-01/a.parquet", "2024-01-01/b.parquet", "2024-01-03/a.parquet", "2024-01-09/z.parquet",
         "misc/u.parquet", "2024-02-30/x.parquet"]
SCHEMA = "entry_id bigint, amount bigint, status string, filename string, source_date string, row_in_file bigint"

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.integers(0, 2),
    st.sampled_from(["posted", "pending", None]),
    st.sampled_from(FILES),
)


def build(rows):
    pos = Counter()
    out = []
    for key, amount, status, f in rows:
        out.append((key, amount, status, f, f[:10] if f[:4].isdigit() else "", pos[f]))
        pos[f] += 1
    return out


def ordered(rows):
    """Rows in a fixed order that tolerates NULLs next to values."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def valid(text):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def order(r):
    d = valid(r[4])
    return (d is None, d or dt.date.min, r[3], r[5])


@settings(
    max_examples=12,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(row, min_size=0, max_size=40))
def test_random_ledgers(spark, rows):
    data = build(rows)
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    key = "entry_id"
    n_null = sum(1 for r in data if r[0] is None)
    sizes = Counter(r[0] for r in data)
    dup_keys = {k for k, c in sizes.items() if k is not None and c >= 2}

    summary = duplicates.duplicate_summary(df, key).first()
    assert summary["total_rows"] == len(data)
    assert summary["duplicate_rows"] == len(data) - len([k for k in sizes if k is not None])
    dist = duplicates.appearances_distribution(df, key).collect()
    assert sum(r["appearances"] * r["number_of_ids"] for r in dist) == len(data)
    per_date = {r["source_date"]: r["duplicate_rows"] for r in duplicates.duplicates_per_date(df, key).collect()}
    assert per_date == dict(Counter(r[4] for r in data if r[0] in dup_keys))
    assert sum(per_date.values()) == summary["duplicate_rows"] - n_null + len(dup_keys)

    # Copies against the first delivery of each duplicated key.
    exact = changed = 0
    by_col = Counter()
    for k in dup_keys:
        group = sorted((r for r in data if r[0] == k), key=order)
        orig = group[0]
        for r in group[1:]:
            diff = [c for c, i in (("amount", 1), ("status", 2)) if r[i] != orig[i]]
            exact += not diff
            changed += bool(diff)
            by_col.update(diff)
    c = copies.copy_change_counts(df, key).first()
    assert (c["exact_copies"], c["copies_with_changes"]) == (exact, changed)
    assert dict(c["columns_that_changed"]) == dict(by_col)
    assert exact + changed + n_null == summary["duplicate_rows"]

    # Keep-latest: one row per group, NULL keys collapsed; idempotent.
    latest = {}
    for k in {r[0] for r in data}:
        latest[k] = max((r for r in data if r[0] == k), key=latest_key)
    kept = ordered(dedupe.keep_latest(df, key).collect())
    assert kept == ordered(latest.values())
    again = ordered(dedupe.keep_latest(dedupe.keep_latest(df, key), key).collect())
    assert again == kept

    # Dropping exact copies keeps the first of each (key, payload) and all NULL-key rows.
    seen, keep = set(), []
    for r in sorted(data, key=order):
        if r[0] is None:
            keep.append(r)
        elif (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            keep.append(r)
    got = ordered(copies.drop_exact_copies(df, key).collect())
    assert got == ordered(keep)

    # Version history numbers every keyed row in delivery order.
    want = []
    for k in {r[0] for r in data if r[0] is not None}:
        group = sorted((r for r in data if r[0] == k), key=order)
        for i, r in enumerate(group):
            nxt = valid(group[i + 1][4]) if i + 1 < len(group) else None
            want.append((k, i + 1, r[3], r[4], valid(r[4]), nxt))
    hist = ordered(dedupe.version_history(df, key).collect())
    assert hist == ordered(want)


def latest_key(r):
    d = valid(r[4])
    return (d is not None, d or dt.date.min, r[3], r[5])
