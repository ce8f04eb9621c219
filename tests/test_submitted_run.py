"""Runs started from the command line, what they save, and the check of the written rows. All rows are made up."""

from __future__ import annotations

import json
import os

import pytest

from ledgerqc.__main__ import main
from ledgerqc.plans.jobs import run_pipeline
from ledgerqc.sinks.parquet import content_metrics, same_content
from tests.test_small_ledger import rows_table, write_file


@pytest.fixture()
def tree(tmp_path):
    """Five days, one with a single row, one with another column order; one key comes twice, one is missing."""
    root = str(tmp_path / "in" / "ledger")
    for day in range(1, 4):
        write_file(root, f"2024-01-0{day}/a.parquet", rows_table([(f"{day}{i}", i) for i in range(4)]))
    write_file(root, "2024-01-04/a.parquet", rows_table([("11", 9)]))
    other = rows_table([("51", 1), (None, 2), ("53", 1)])
    write_file(root, "2024-01-05/a.parquet", other.select(["amount", "entry_id", "status"]))
    return root


def test_folders_come_from_the_environment_and_findings_are_saved(spark, tree, tmp_path, monkeypatch, capsys):
    out = str(tmp_path / "out put")
    monkeypatch.setenv("LEDGER_PATH", tree)
    monkeypatch.setenv("OUTPUT_PATH", out)
    main(["run"])
    figures = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert figures["export_complete"] and figures["exported_rows"] == 16
    assert {tuple(r) for r in spark.read.parquet(figures["findings_path"]).collect()} == {
        ("schema", "2024-01-05/a.parquet", None, None), ("nulls", "entry_id", 1, None), ("duplicates", "2024-01-01", 1, None),
        ("duplicates", "2024-01-04", 1, None), ("low_volume", "2024-01-04", 1, 4.0),
    }
    assert os.path.isfile(f"{out}/duplicate_analysis.json")
    monkeypatch.setenv("OUTPUT_PATH", f"{out}/report")
    main(["report"])
    assert os.listdir(f"{out}/report") and json.load(open(f"{out}/report/duplicate_analysis.json"))["total_rows"] == 16


def test_output_beside_the_input_is_fine_but_not_inside(spark, tree):
    assert run_pipeline(spark, tree, os.path.dirname(tree))["exported_rows"] == 16
    with pytest.raises(ValueError, match="overlaps"):
        run_pipeline(spark, tree, f"{tree}/out")


def test_changed_lost_and_doubled_rows_are_noticed(spark):
    rows = [(1, "a", None, {"k": 1}), (2, None, "a", {}), (2, None, "a", {}), (3, "", "", None)]
    schema = "id int, x string, y string, m map<string, int>"
    table = spark.createDataFrame(rows, schema)
    expected = table.agg(*(c.alias(n) for n, c in content_metrics(table).items())).first().asDict()
    assert same_content(spark.createDataFrame(rows[::-1], schema).select("y", "m", "id", "x"), expected)
    for other in (rows[1:], rows + rows[:1], [(1, None, "a", {"k": 1}), *rows[1:]], [(1, "a", None, {"k": 2}), *rows[1:]],
                  [rows[0], rows[0], rows[0], rows[3]]):
        assert not same_content(spark.createDataFrame(other, schema), expected)
