"""Jobs that populate the payment history: the initial load, backfills, and upserts of labelled live payments."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from cardwarden.operators.conform import conform_payments, from_history_file
from cardwarden.operators.history_files import archived_payments, classify_archived
from cardwarden.operators.joins import broadcast_if_small
from cardwarden.operators.keys import INSERTED, classify_inserts, filter_by_batch_keys
from cardwarden.operators.payments import filter_labelled_payments
from cardwarden.runtime import materialize, stored
from cardwarden.schema import (
    HISTORY_TABLE,
    KEY,
    LABEL,
    PAYMENT_SCHEMA,
    SCORING_TABLE,
    PREDICTION,
)
from cardwarden.sources.csv_blocks import RAW_COLUMNS
from cardwarden.sources.warehouse import Warehouse

ARCHIVE_REJECTS = "archive_rejects"
BACKFILL_LEDGER = "backfill_ledger"
BACKFILL_REJECTS = "backfill_rejects"
KEPT = "kept"
LABELLED = "labelled"

log = logging.getLogger(__name__)


def ensure_payment_tables(warehouse: Warehouse) -> None:
    """Create the history and scoring tables if they do not exist."""
    with warehouse.transaction() as txn:
        for name in (HISTORY_TABLE, SCORING_TABLE):
            txn.ensure_table(name, PAYMENT_SCHEMA)


def seed_if_empty(warehouse: Warehouse, archives: DataFrame) -> bool:
    """Load the zipped history files if the history table is empty. Return whether the load ran.

    Unreadable archives and rejected records go to ``archive_rejects`` with their rejection reason and raw text.
    """
    ensure_payment_tables(warehouse)
    with warehouse.transaction() as txn:
        if not txn.read(HISTORY_TABLE).isEmpty():
            log.info("The history has rows, so no archive is loaded")
            return False
        records_df = classify_archived(archived_payments(archives))
        is_inserted = col("outcome") == INSERTED
        rejected_df = records_df.filter(~is_inserted).withColumn(
            "bad_column", expr("if(NOT surplus, bad_column, NULL)")
        )
        rejected_df = rejected_df.selectExpr(
            "archive_id",
            "record_no",
            "outcome AS reason",
            "bad_column",
            KEY,
            *RAW_COLUMNS
        )
        txn.append_all(
            {
                HISTORY_TABLE: records_df.filter(is_inserted),
                ARCHIVE_REJECTS: rejected_df,
            },
            HISTORY_TABLE,
        )
    return True


def insert_new_payments(
    warehouse: Warehouse, staged_df: DataFrame, order_col: str = "row_id"
) -> DataFrame:
    """Insert history-file records with new keys into the history. Return all records, typed, with their ``outcome``.

    Rejected records go to ``backfill_rejects`` in raw form. ``backfill_ledger`` stores a digest of every record,
    including its file and ``order_col``, so a rerun does not quarantine records that were already processed.
    """
    ensure_payment_tables(warehouse)
    with warehouse.transaction() as txn:
        raw_df = staged_df.withColumn("raw", struct("*")).withColumn(
            "digest", md5(to_json("raw"))
        )
        typed_df = stored(conform_payments(from_history_file(raw_df)))
        records_df = classify_inserts(typed_df, col(order_col), txn.read(HISTORY_TABLE))
        txn.ensure_table(BACKFILL_LEDGER, typed_df.select("digest").schema)
        processed_digests_df = stored(
            filter_by_batch_keys(txn.read(BACKFILL_LEDGER), typed_df, "digest")
        )
        is_inserted = col("outcome") == INSERTED
        rejected_df = records_df.filter(~is_inserted).join(
            processed_digests_df, "digest", "left_anti"
        )
        appends = {
            HISTORY_TABLE: records_df.filter(is_inserted),
            BACKFILL_REJECTS: rejected_df.select("raw.*", "outcome", "bad_column"),
            BACKFILL_LEDGER: typed_df.select("digest").join(
                processed_digests_df, "digest", "left_anti"
            ),
        }
        txn.append_all(appends, HISTORY_TABLE)
    return records_df.drop("raw", "digest")


def merge_labelled_payments(warehouse: Warehouse, live_df: DataFrame) -> DataFrame:
    """Upsert labelled live payments into the history for use in the next training run.

    New payments are ``inserted`` without their prediction; existing ones with a null label are ``labelled``.
    Existing labels are never overwritten. Return the merged history, with each row's ``merge_action``.
    """
    ensure_payment_tables(warehouse)
    with warehouse.transaction() as txn:
        labelled_df = filter_labelled_payments(live_df).drop(PREDICTION)
        matched_df = filter_by_batch_keys(txn.read(HISTORY_TABLE), labelled_df).select(
            KEY, isnull(LABEL).alias("unlabelled")
        )
        action = when(isnull("unlabelled"), INSERTED).when(col("unlabelled"), LABELLED)
        upserts_df = materialize(
            labelled_df.join(matched_df, KEY, "left")
            .withColumn("merge_action", action)
            .filter(isnotnull("merge_action"))
        )
        label_updates_df = upserts_df.filter(col("merge_action") == LABELLED).select(
            KEY, col(LABEL).alias("live_label")
        )
        label_updates_df = broadcast_if_small(label_updates_df)
        txn.update(
            HISTORY_TABLE,
            lambda df: df.join(label_updates_df, KEY, "left").withColumn(
                LABEL, coalesce(LABEL, "live_label")
            ),
            affected=lambda df: df.filter(isnull(LABEL)).join(
                label_updates_df, KEY, "left_semi"
            ),
        )
        existing_df = txn.read(HISTORY_TABLE).join(label_updates_df, KEY, "left")
        inserted_df = txn.append(
            HISTORY_TABLE,
            upserts_df.filter(col("merge_action") == INSERTED),
            exclusive=True,
        )
    existing_df = existing_df.withColumn(
        "merge_action", when(isnull("live_label"), KEPT).otherwise(LABELLED)
    )
    return existing_df.drop("live_label").unionByName(
        inserted_df.withColumn("merge_action", lit(INSERTED))
    )
