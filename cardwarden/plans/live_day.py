"""Jobs that run ingestion and scoring against the same scoring table."""

from pyspark.sql import DataFrame

from cardwarden.functions.measures import sum_amount_if, sum_counts
from cardwarden.models.store import ModelStore
from cardwarden.operators.columns import union_all
from cardwarden.operators.payments import scorable_payments, table_status
from cardwarden.operators.verdicts import alert_message
from cardwarden.plans.scoring import ALERTS, score_pending
from cardwarden.schema import SCORING_TABLE
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming.ingestion import INGEST_LEDGER, ingest_payment_stream

DAY_SUMMARIES = "day_summaries"

_SUMMARY_METRICS = (
    "n_inserted",
    "n_refused",
    "n_scored",
    "n_flagged",
    "flagged_amount",
)


def ingest_score_and_alert(
    warehouse: Warehouse, messages: DataFrame, store: ModelStore, run_id: str
) -> DataFrame:
    """Ingest all available messages into the scoring table, score the backlog, and return the daily summary.

    The summary covers all ledger entries and alerts not included in an earlier summary, so a run that
    resumes after an interruption still reports the stages completed before it.
    """
    ingest_payment_stream(warehouse, messages).awaitTermination()
    score_pending(warehouse, store, run_id)
    with warehouse.transaction() as txn:
        table_counts_df = table_status(txn.read(SCORING_TABLE)).selectExpr(
            "n_rows AS table_rows", "n_pending"
        )
        metric_dfs = [txn.read(INGEST_LEDGER), txn.read(ALERTS), table_counts_df]
        if txn.has_table(DAY_SUMMARIES):
            metric_dfs.append(
                txn.read(DAY_SUMMARIES).selectExpr(
                    *(f"-{name} AS {name}" for name in _SUMMARY_METRICS)
                )
            )
        summary_df = union_all(metric_dfs).agg(
            (sum_counts("n_inserted") + sum_counts("n_refused")).alias("n_messages"),
            *(
                sum_counts(name).alias(name)
                for name in (
                    "n_inserted",
                    "n_refused",
                    "table_rows",
                    "n_scored",
                    "n_flagged",
                )
            ),
            sum_amount_if(amount="flagged_amount").alias("flagged_amount"),
            sum_counts("n_pending").alias("n_pending"),
            alert_message(sum_counts("n_flagged")).alias("message"),
        )
        return txn.append(DAY_SUMMARIES, summary_df, exclusive=True)


def score_while_ingesting(
    warehouse: Warehouse,
    messages: DataFrame,
    store: ModelStore,
    run_id: str,
    interval: str | None = None,
    seconds_between_runs: float = 60.0,
) -> None:
    """Score the backlog periodically while ingestion runs, and once more after it terminates.

    The two never block each other: ingestion only appends parts to the table, and a scoring run only
    replaces parts that it has read.
    """
    ingestion_query = ingest_payment_stream(warehouse, messages, interval=interval)
    try:
        is_terminated = False
        while not is_terminated:
            is_terminated = not ingestion_query.isActive
            if not scorable_payments(warehouse.read(SCORING_TABLE)).isEmpty():
                score_pending(warehouse, store, run_id)
            ingestion_query.awaitTermination(seconds_between_runs)
    finally:
        ingestion_query.stop()
