"""Double postings, restated months, change feeds, row rules and reversal balances on small made-up ledgers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerqc.functions.paths import FILENAME, SOURCE_DATE
from ledgerqc.operators.missing_keys import key_repairs, with_repaired_keys
from ledgerqc.operators.overlaps import file_overlaps
from ledgerqc.operators.postings import double_postings
from ledgerqc.operators.reversals import reversal_balances
from ledgerqc.operators.rules import Known, Lookup, Rule, check_rules, quarantine
from ledgerqc.operators.snapshots import apply_changes, export_at, export_changes, restated_months
from ledgerqc.session import scratch_path
from ledgerqc.sources.tree import with_source_date

ENTRY = (
    "entry_id bigint, account_id bigint, direction string, amount decimal(18,2), currency string, "
    "posted_at timestamp_ntz, reversal_of bigint, filename string, row_in_file bigint"
)


def entry(entry_id, account=1, direction="D", amount="10.00", currency="EUR", posted="2024-01-10 12:00", reverses=None,
          file="2024-01-11/a.parquet", row=0):
    posted = datetime.fromisoformat(posted) if isinstance(posted, str) else posted
    return entry_id, account, direction, amount and Decimal(amount), currency, posted, reverses, file, row


def ledger_of(spark, rows):
    return with_source_date(spark.createDataFrame(rows, ENTRY))


def manifest_of(spark, files: dict[str, str]):
    return spark.createDataFrame([(f, datetime.fromisoformat(t)) for f, t in files.items()], "file_path string, delivered_at timestamp_ntz")


def test_a_group_of_postings_can_last_longer_than_the_gap(spark):
    rows = [
        entry(4, posted="2024-01-10 12:00"), entry(2, posted="2024-01-11 12:00", currency=" eur\n"),
        entry(3, posted="2024-01-12 11:59:59.999999"), entry(9, posted="2024-01-13 12:00"),
        entry(5, direction="C"), entry(6, amount=None), entry(7, account=2), entry(8, account=2, row=1), entry(8, account=2, row=0),
        entry(None, account=3), entry(None, account=3), entry(10, account=4), entry(10, account=4, row=1),
    ]
    found = {(r["account_id"], r["first_posted_at"], r["last_posted_at"], tuple(r["entry_ids"]))
             for r in double_postings(ledger_of(spark, rows)).collect()}
    assert found == {
        (1, datetime(2024, 1, 10, 12), datetime(2024, 1, 12, 11, 59, 59, 999999), (2, 3, 4)),
        (2, datetime(2024, 1, 10, 12), datetime(2024, 1, 10, 12), (7, 8)),
    }


def test_postings_by_gaps_of_any_length(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = [entry(i, account=rng.randint(1, 4), posted=start + timedelta(minutes=rng.randint(0, 20_000))) for i in range(400)]
    ledger = ledger_of(spark, rows).persist()
    for gap in (timedelta(minutes=7), timedelta(hours=3), timedelta(hours=30)):
        want = set()
        for account in range(1, 5):
            group = []
            for posted, i in sorted((r[5], r[0]) for r in rows if r[1] == account) + [(datetime(3000, 1, 1), -1)]:
                if group and posted - group[-1][0] > gap:
                    want |= {tuple(sorted(i for _, i in group))} if len(group) > 1 else set()
                    group = []
                group.append((posted, i))
        assert {tuple(r["entry_ids"]) for r in double_postings(ledger, within=gap).collect()} == want


FILES = {
    "2024-01-20/a.parquet": "2024-01-20 20:00", "2024-01-31/late.parquet": "2024-02-01 00:00",
    "2024-02-10/resend.parquet": "2024-02-10 20:00", "2024-01-25/overtaken.parquet": "2024-03-05 08:00",
}
A, LATE, RESEND, OVERTAKEN = FILES


def history(spark):
    """Corrections after month end, a late file, one that arrives after its successor, and one that isn't listed."""
    return ledger_of(spark, [
        entry(1, 1, "C", "100.00", file=A), entry(1, 1, "C", "90.00", file=RESEND), entry(1, 1, "C", "1.00", file=OVERTAKEN),
        entry(2, 2, "D", "5.00", file=LATE), entry(3, 3, "C", "7.00", file=A, row=1), entry(3, 3, "C", "8.00", file=A, row=2),
        entry(None, 4, "C", "1.00", file=A, row=3), entry(None, 4, "C", "2.00", file=RESEND, row=4),
        entry(5, 5, "C", "3.00", posted="2024-02-10 09:00", file=RESEND, row=1), entry(6, 6, "C", None, file=RESEND, row=2),
        entry(7, 7, "C", "4.00", file="manual/b.parquet"), entry(8, 8, "D", "6.00", file=A, row=5),
        entry(8, 9, "D", "6.00", file=RESEND, row=5),
    ])


def test_months_restated_after_their_end(spark):
    found = {(r["account_id"], str(r["closed_total"]), str(r["current_total"]), str(r["difference"]))
             for r in restated_months(history(spark), manifest_of(spark, FILES)).collect()}
    assert found == {
        (1, "100.00", "90.00", "-10.00"), (2, "0.00", "-5.00", "-5.00"), (4, "1.00", "3.00", "2.00"),
        (8, "-6.00", "0.00", "6.00"), (9, "0.00", "-6.00", "-6.00"),
    }


def test_changes_bring_an_earlier_export_up_to_date(spark):
    ledger, manifest = history(spark), manifest_of(spark, FILES)
    for since in ("2024-01-01", "2024-02-01 00:00:00", "2024-02-05", "2024-04-01"):
        before, after = export_at(ledger, manifest, since), export_at(ledger, manifest, "2999-01-01")
        changes = export_changes(ledger, manifest, since)
        upserted = apply_changes(before, changes)
        assert sorted(map(str, upserted.drop(FILENAME).collect())) == sorted(map(str, after.drop(FILENAME).collect())), since
        assert all((r["change"] == "insert") == (r["changed_columns"] == []) for r in changes.collect())
    assert changes.count() == 0
    found = {r["entry_id"]: (r["change"], r["changed_columns"]) for r in export_changes(ledger, manifest, "2024-02-01").collect()}
    assert found == {1: ("update", ["amount"]), 2: ("insert", []), 5: ("insert", []), 6: ("insert", []), 8: ("update", ["account_id"])}


def test_rows_pass_or_fail_and_none_is_lost(spark):
    rows = [entry(1), entry(1), entry(None, amount="-1.00"), entry(None, amount="-1.00"), entry(2, amount=None), entry(3, account=9),
            entry(4, currency="usd"), entry(5, reverses=1), entry(6, reverses=77)]
    ledger = ledger_of(spark, rows).drop(SOURCE_DATE)
    accounts = spark.createDataFrame([(9, datetime(2023, 5, 1), "EUR"), (9, None, "USD")], "account_id int, closed timestamp_ntz, currency string")
    rules = [
        Rule("key", "entry_id IS NULL"), Rule("amount", "amount <= 0"), Known("currency", "currency", "accounts", "currency"),
        Known("reversal", "reversal_of", "ledger", "entry_id"), Rule("column that is not there", "price > 3"),
        Known("table that is not there", "currency", "rates", "currency"),
        Rule("open", "closed_on < posted_at", Lookup("accounts", "account_id", "min(closed) AS closed_on")),
    ]
    passing, failing, counts = quarantine(ledger, rules, {"accounts": accounts, "ledger": ledger}, scratch_path(spark, "rules"))
    assert Counter(map(tuple, passing.collect())) + Counter(map(tuple, failing.drop("failed_rules").collect())) == Counter(
        map(tuple, ledger.collect())
    )
    broken = defaultdict(list)
    for r in failing.collect():
        broken[r["entry_id"]].append(r["failed_rules"])
    assert broken == {None: [["amount", "key"]] * 2, 3: [["open"]], 4: [["currency"]], 6: [["reversal"]]}
    assert counts == {
        "key": 2, "amount": 2, "currency": 1, "reversal": 1, "open": 1, "column that is not there": 0, "table that is not there": 0,
    }
    assert check_rules(ledger.limit(0), rules, {"accounts": accounts, "ledger": ledger}).count() == 0


def test_reversals_net_to_zero_over_whole_chains(spark):
    ledger = ledger_of(spark, [
        entry(1, amount="10.00"), entry(1, amount="12.00", row=1), entry(2, direction="C", amount="12.00", reverses=1),
        entry(3, amount="5.00"), entry(10, reverses=11), entry(11, reverses=10), entry(12, reverses=10), entry(13, reverses=13),
        entry(20, direction="C", reverses=99), entry(30, amount=None), entry(31, direction="C", reverses=30), entry(40, amount="1.00"),
    ])
    corrections = spark.createDataFrame(
        [(4, 3, "C", Decimal("5.00")), (5, 4, "D", Decimal("5.00")), (6, 3, "C", Decimal("4.50")), (41, 40, "x", Decimal("1.00"))],
        "entry_id bigint, reversal_of bigint, direction string, amount decimal(18,2)",
    )
    found = {r[0]: (r[1], r[2] and str(r[2]), r[3] if r[3] is None else str(r[3]), r[4]) for r in reversal_balances(ledger, corrections).collect()}
    assert found == {
        1: (1, "12.00", "0.00", True), 3: (3, "5.00", "0.50", False), 99: (1, None, None, None), 30: (1, None, None, None),
        40: (1, "1.00", None, None),
    }


def test_a_file_sent_again_in_full_repeats_all_its_keys(spark):
    files = {"2024-01-02/a": [1, 2, 3, 3], "2024-01-09/a-again": [1, 2, 3], "2024-01-10/b": [3, 4, 5, None], "misc/c": [5], "2024-02-30/d": [6]}
    rows = [(k, f) for f, keys in files.items() for k in keys]
    found = {tuple(r) for r in file_overlaps(spark.createDataFrame(rows, "key int, filename string")).collect()}
    third = 1 / 3 * 100
    assert found == {
        ("2024-01-02/a", "2024-01-09/a-again", 3, 3, 100.0), ("2024-01-02/a", "2024-01-10/b", 1, 3, third),
        ("2024-01-09/a-again", "2024-01-10/b", 1, 3, third), ("2024-01-10/b", "misc/c", 1, 1, 100.0),
    }


def test_missing_keys_come_from_the_only_copy(spark):
    times = ("2024-01-01 08:00", "2024-01-01 09:00", "2024-01-01 10:00")
    rows = [entry(1, posted=times[0]), entry(1, posted=times[0]), entry(None, posted=times[0], amount="2.00"), entry(None, posted=times[0]),
            entry(2, posted=times[1]), entry(3, posted=times[1]), entry(None, posted=times[1]), entry(None, posted=times[2]),
            entry(None, posted=None), entry(4, posted=None)]
    ledger = ledger_of(spark, rows)
    repairs = key_repairs(ledger, "entry_id")
    assert {(r["posted_at"].hour, r["candidate_keys"], r["repaired_key"], r["keyless_rows"]) for r in repairs.collect()} == {
        (8, 1, 1, 2), (9, 2, None, 1), (10, 0, None, 1)
    }
    repaired = with_repaired_keys(ledger, repairs, "entry_id")
    assert repaired.columns == ledger.columns
    assert Counter(r["entry_id"] for r in repaired.collect()) == {1: 4, 2: 1, 3: 1, 4: 1, None: 3}
