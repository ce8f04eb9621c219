"""Command line: the full quality run over a delivery tree, or only its duplicate report.

    spark-submit ledgerqc/__main__.py run /data/ledger /data/out --remove
    LEDGER_PATH=/data/ledger OUTPUT_PATH=/data/out python -m ledgerqc report
"""

from __future__ import annotations

import argparse
import json
import logging
import os

from ledgerqc.operators.keys import DEFAULT_KEY
from ledgerqc.plans.jobs import analysis_job, run_pipeline
from ledgerqc.session import build_session
from ledgerqc.sources import load_ledger


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerqc", description=__doc__.partition("\n")[0])
    parser.add_argument("job", choices=["run", "report"], help="full quality run, or duplicate report only")
    parser.add_argument("ledger", nargs="?", default=os.environ.get("LEDGER_PATH"), help="root of the delivery tree")
    parser.add_argument("output", nargs="?", default=os.environ.get("OUTPUT_PATH"), help="folder for results")
    parser.add_argument("--key", default=DEFAULT_KEY, help="column that identifies an entry")
    parser.add_argument("--remove", action="store_true", help="keep only the latest delivery of each entry")
    options = parser.parse_args(arguments)
    if not options.ledger or not options.output:
        parser.error("name both folders, or set LEDGER_PATH and OUTPUT_PATH")
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if not spark.conf.get("spark.checkpoint.dir", None):
        # Files and folders that begin with an underscore are not read as data.
        spark.conf.set("spark.checkpoint.dir", f"{options.output.rstrip('/')}/_work")
    if options.job == "run":
        result = run_pipeline(spark, options.ledger, options.output, key=options.key, remove=options.remove)
    else:
        result = analysis_job(load_ledger(spark, options.ledger), options.output, options.key).first().asDict(True)
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
