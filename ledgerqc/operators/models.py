"""Learned and statistical scores over delivered rows.

* ``audit_verdict_model``: a Spark ML random forest that learns analyst
  verdicts (valid, duplicate, amount error, correction) from how a row relates
  to the other deliveries of its key;
* ``amount_anomaly_scores``: a robust z-score of each amount against the
  median and MAD of its account and entry type;
* ``volume_forecast``: each sender's expected rows per delivery date from the
  same weekday in earlier weeks.

Features are built with joins and aggregates over the ledger; training and
scoring run in Spark ML, so nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, valid_date
from ledgerqc.functions.text import fold_text
from ledgerqc.operators.copies import ORIG, copy_pairs
from ledgerqc.operators.duplicates import delivery_rank
from ledgerqc.operators.key_filter import join_few_keys
from ledgerqc.session import stage

log = logging.getLogger(__name__)

# Audits whose id is divisible by this number form the held-out test set.
TEST_MODULUS = 5

_STATUSES = ("posted", "pending", "reversed", "corrected")
_FILE_KINDS = ("resend", "migration", "export", "part", "core")


def audit_labels(audits: DataFrame) -> DataFrame:
    """Label per (entry_id, file_path): its latest non-NULL verdict, ties to the larger audit_id.

    ``is_test`` marks pairs held out of training: the labelling audit, or the
    latest audit of any verdict, has an id divisible by ``TEST_MODULUS``.
    """
    order = F.struct("audited_at", "audit_id")
    latest_any = audits.groupBy("entry_id", "file_path").agg(F.max_by("audit_id", order).alias("_last_any"))
    labelled = (
        audits.filter(F.col("verdict").isNotNull())
        .groupBy("entry_id", "file_path")
        .agg(F.max_by(F.struct("verdict", "audit_id"), order).alias("_l"))
        .select("entry_id", "file_path", F.col("_l.verdict").alias("label"), F.col("_l.audit_id").alias("label_audit"))
    )
    return labelled.join(latest_any, on=["entry_id", "file_path"], how="left").select(
        "entry_id",
        "file_path",
        "label",
        (F.col("label_audit") % TEST_MODULUS == 0).alias("is_test"),
        ((F.col("label_audit") % TEST_MODULUS == 0) | (F.col("_last_any") % TEST_MODULUS == 0)).alias("held_out"),
    )


def delivery_features(ledger: DataFrame, key: str = "entry_id") -> DataFrame:
    """One feature row per (key, filename) of rows with a key.

    Features describe the row and its place among its key's deliveries:
    copies of the key, whether it is the original, how it differs from the
    original, how many days after it it came, its status, amount and the kind
    of file it came in.
    """
    k = F.col(f"`{key}`")
    rows = ledger.filter(k.isNotNull())
    per_key = rows.groupBy(k).agg(
        F.count(F.lit(1)).alias("appearances"),
        F.min(delivery_rank(rows)).alias("_first"),
        F.countDistinct(FILENAME).alias("files"),
    )
    pairs = copy_pairs(rows, key).select(
        k, FILENAME, ROW_IN_FILE, "changed_columns",
        F.datediff(valid_date(SOURCE_DATE), valid_date(F.col(f"{ORIG}{SOURCE_DATE}"))).alias("lag"),
    )
    d = rows.join(per_key, on=key).join(pairs, on=[key, FILENAME, ROW_IN_FILE], how="left")
    changed = F.coalesce(F.col("changed_columns"), F.array().cast("array<string>"))
    is_orig = (F.col(FILENAME) == F.col(f"_first.{FILENAME}")) & (F.col(ROW_IN_FILE) == F.col(f"_first.{ROW_IN_FILE}"))
    status = fold_text("status")
    name = F.lower(F.element_at(F.split(FILENAME, "/"), -1))
    amount = F.col("amount").cast("double")
    feats = {
        "f_appearances": F.col("appearances"),
        "f_files": F.col("files"),
        "f_original": is_orig,
        "f_exact_copy": F.col("changed_columns").isNotNull() & (F.size(changed) == 0),
        "f_changed": F.size(changed),
        **{f"f_changed_{c}": F.array_contains(changed, c) for c in ("amount", "status", "entry_type", "narrative")},
        "f_lag": F.coalesce(F.col("lag"), F.lit(-1)),
        **{f"f_status_{s}": status == s for s in _STATUSES},
        "f_status_null": status.isNull(),
        "f_amount_sign": F.signum(amount),
        "f_amount_log": F.coalesce(F.log1p(F.abs(amount)), F.lit(-1.0)),
        "f_reversal": F.col("reversal_of").isNotNull(),
        "f_type_null": F.col("entry_type").isNull(),
        "f_undated": valid_date(SOURCE_DATE).isNull(),
        **{f"f_file_{kind}": name.startswith(kind) for kind in _FILE_KINDS},
    }
    per_row = d.select(k, FILENAME, *[F.coalesce(e.cast("double"), F.lit(0.0)).alias(n) for n, e in feats.items()])
    names = [c for c in per_row.columns if c.startswith("f_")]
    return per_row.groupBy(k, FILENAME).agg(
        F.count(F.lit(1)).cast("double").alias("f_rows_in_file"), *[F.max(c).alias(c) for c in names]
    )


def audit_verdict_model(
    ledger: DataFrame, audits: DataFrame, key: str = "entry_id", seed: int = 7, num_trees: int = 60
) -> tuple[DataFrame, dict]:
    """Predicted verdict and confidence for every delivered (key, filename), and test metrics.

    Trains on labelled pairs outside the test set only; returns
    ``entry_id, filename, predicted_verdict, confidence`` and a dict with
    the accuracy on test pairs and the share of their most common label.
    """
    # Training, scoring and testing all read the features, so they are computed once.
    features = stage(delivery_features(ledger, key), "delivery-features")
    names = [c for c in features.columns if c.startswith("f_")]
    labels = audit_labels(audits).withColumnRenamed("file_path", FILENAME).withColumnRenamed("entry_id", key)
    labelled = stage(join_few_keys(features, stage(labels, "labels"), key, on=[key, FILENAME]), "labelled-features")
    train = labelled.filter(~F.col("held_out"))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_idx", numTrees=num_trees, maxDepth=8, seed=seed
    )
    index_model = indexer.fit(train)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = Pipeline(stages=[assembler, forest]).fit(index_model.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_verdict", labels=index_model.labels)
    out = to_label.transform(model.transform(features)).select(
        F.col(key).alias("entry_id"),
        F.col(FILENAME).alias("filename"),
        "predicted_verdict",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    test = labelled.filter(F.col("is_test"))
    judged = to_label.transform(model.transform(test))
    m = judged.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("predicted_verdict")).alias("right"),
    ).first()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    metrics = {
        "test_pairs": int(m["n"]),
        "accuracy": (m["right"] / m["n"]) if m["n"] else None,
        "majority_share": (majority / m["n"]) if m["n"] else None,
    }
    log.info("verdict model test accuracy %s (majority share %s)", metrics["accuracy"], metrics["majority_share"])
    return out, metrics


def amount_anomaly_scores(
    ledger: DataFrame, accounts: DataFrame | None = None, threshold: float = 3.5
) -> DataFrame:
    """Robust z-score of each amount against its (account, folded entry type) group.

    ``score = 0.6745 * |amount - median| / MAD`` with approximate group
    medians; groups with a zero MAD fall back to the mean absolute deviation.
    A row without an amount has no score. Rows whose account the master does not know are flagged as well.
    """
    amount = F.col("amount").cast("double")
    typed = ledger.withColumn("_type", fold_text("entry_type")).withColumn("_amount", amount)
    # Rows without an entry type are a group of their own, which a join on NULL would lose.
    typed = typed.withColumn("_group", F.coalesce("_type", F.lit("\0")))
    group = ["account_id", "_group"]
    medians = typed.groupBy(*group).agg(
        F.percentile_approx("_amount", 0.5, 1000).alias("median_amount"), F.count("_amount").alias("group_rows")
    )
    dev = typed.join(medians, on=group, how="left").withColumn("_dev", F.abs(F.col("_amount") - F.col("median_amount")))
    mads = dev.groupBy(*group).agg(
        F.percentile_approx("_dev", 0.5, 1000).alias("mad"), F.avg("_dev").alias("mean_dev")
    )
    scored = dev.join(mads, on=group, how="left")
    spread = F.when(F.col("mad") > 0, F.col("mad") / F.lit(0.6745)).otherwise(F.col("mean_dev") * F.lit(1.2533))
    score = F.when(spread > 0, F.col("_dev") / spread).when(F.col("_dev") == 0, F.lit(0.0))
    out = scored.select(
        F.col("entry_id"), F.col(FILENAME).alias("filename"), "account_id",
        F.col("_type").alias("entry_type"), F.col("amount"), "median_amount", "group_rows",
        score.alias("anomaly_score"),
    )
    if accounts is not None:
        known = accounts.select("account_id", F.lit(True).alias("_known"))
        out = out.join(known, on="account_id", how="left").withColumn(
            "unknown_account", F.col("_known").isNull()
        ).drop("_known")
    return out.withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") > F.lit(threshold), F.lit(False)))


def volume_forecast(ledger: DataFrame, manifest: DataFrame, weeks: int = 4, ratio: float = 0.5) -> DataFrame:
    """Per sender and valid delivery date: rows, expected rows and a low flag.

    The expectation is the mean of the same weekday over the previous
    ``weeks`` weeks of that sender (NULL without history); dates below
    ``ratio`` of it are low. Rows are counted per file first, then joined to
    the manifest as two file-level tables.
    """
    per_file = ledger.groupBy(FILENAME, SOURCE_DATE).agg(F.count(F.lit(1)).alias("rows"))
    senders = manifest.select(F.col("file_path").alias(FILENAME), "sender")
    per_day = (
        per_file.join(senders, on=FILENAME, how="left")
        .withColumn("day", valid_date(SOURCE_DATE))
        .filter(F.col("day").isNotNull())
        .groupBy("sender", "day")
        .agg(F.sum("rows").cast("bigint").alias("row_count"))
    )
    w = (
        Window.partitionBy("sender", F.dayofweek("day"))
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7 * weeks, -1)
    )
    expected = F.avg("row_count").over(w)
    return per_day.select(
        "sender",
        F.col("day").alias("delivery_date"),
        "row_count",
        expected.alias("expected_rows"),
    ).withColumn("low_volume", F.coalesce(F.col("row_count") < F.lit(ratio) * F.col("expected_rows"), F.lit(False)))
