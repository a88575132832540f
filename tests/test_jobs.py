"""Test that batch jobs write atomically and can be rerun after an interruption."""

from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.types import StructType

from cardwarden.models.signature import SignatureError
from cardwarden.operators.verdicts import ALL_CLEAR_TEXT
from cardwarden.plans import history, scoring
from cardwarden.plans.uploads import load_any_csv, load_csv_with_lineage
from cardwarden.schema import CARD, HISTORY_TABLE, KEY, PAYMENT_SCHEMA, SCORING_TABLE
from cardwarden.sources.warehouse import Warehouse
from tests.support import (
    make_archive_rows,
    timestamp_at,
    make_dataframe,
    collect_as_map,
    stopping_at,
    make_upload_rows,
    zipped,
)


class TestSeeding:
    @pytest.fixture
    def delivered(self, spark):
        first_archive = zipped("trans_num,amt\na,oops\na,1\na,2\nb,3,surplus\n")
        return make_dataframe(
            spark,
            "payment_archives",
            make_archive_rows(
                first_archive, b"no archive", zipped("amt,trans_num\n4,a\n5,b\n")
            ),
        )

    def test_loads_first_valid_record_per_key_and_quarantines_rejects(
        self, warehouse, delivered
    ):
        assert history.seed_if_empty(warehouse, delivered)
        assert collect_as_map(warehouse.read(HISTORY_TABLE), "trans_num", "amount") == {
            "a": 1,
            "b": 5,
        }
        assert warehouse.read(SCORING_TABLE).isEmpty()
        assert set(warehouse.read(history.ARCHIVE_REJECTS).collect()) == {
            (0, 1, "invalid", "amount", "a", "trans_num,amt", "a,oops"),
            (0, 3, "repeated", None, "a", "trans_num,amt", "a,2"),
            (0, 4, "surplus", None, None, "trans_num,amt", "b,3,surplus"),
            (1, None, "damaged_archive", None, None, None, None),
            (2, 1, "repeated", None, "a", "amt,trans_num", "4,a"),
        }

    def test_load_is_atomic_and_idempotent(self, warehouse, delivered):
        with stopping_at(history.ARCHIVE_REJECTS):
            history.seed_if_empty(warehouse, delivered)
        assert warehouse.read(HISTORY_TABLE).isEmpty()
        assert [history.seed_if_empty(warehouse, delivered) for _ in range(2)] == [
            True,
            False,
        ]
        assert warehouse.read(HISTORY_TABLE).count() == 2


def test_backfill_deduplicates_keys_and_is_idempotent(spark, warehouse):
    warehouse.append_table(
        HISTORY_TABLE,
        make_dataframe(spark, "payments", [{"trans_num": "old", "amount": Decimal(9)}]),
    )
    records = [("new", "oops"), ("new", "1"), ("new", "2"), ("old", "3")]
    staged_df = make_dataframe(
        spark,
        "staged_payments",
        [dict(row_id=n, trans_num=k, amt=v) for n, (k, v) in enumerate(records)],
    )
    for expected_outcomes in (
        ["invalid", "inserted", "repeated", "stored"],
        ["invalid", "stored", "stored", "stored"],
    ):
        assert collect_as_map(
            history.insert_new_payments(warehouse, staged_df), "row_id", "outcome"
        ) == dict(enumerate(expected_outcomes))
        assert sorted(
            warehouse.read(HISTORY_TABLE).select("trans_num", "amount").collect()
        ) == [("new", 1), ("old", 9)]
        rejects_df = warehouse.read(history.BACKFILL_REJECTS).select(
            "row_id", "amt", "outcome"
        )
        assert sorted(rejects_df.collect()) == [
            (0, "oops", "invalid"),
            (2, "2", "repeated"),
            (3, "3", "stored"),
        ]


def test_merge_is_idempotent(spark, warehouse):
    existing_rows = [{"trans_num": "known", "is_fraud": False}, {"trans_num": "open"}]
    warehouse.append_table(
        HISTORY_TABLE, make_dataframe(spark, "payments", existing_rows)
    )
    source_df = make_dataframe(
        spark,
        "payments",
        [{"trans_num": key, "is_fraud": True} for key in ("known", "open", "new")],
    )
    for expected_actions in (["kept", "labelled", "inserted"], ["kept"] * 3):
        merged_df = history.merge_labelled_payments(warehouse, source_df)
        assert collect_as_map(merged_df, "trans_num", "merge_action") == dict(
            zip(("known", "open", "new"), expected_actions)
        )
        labels_df = warehouse.read(HISTORY_TABLE).select("trans_num", "is_fraud")
        assert sorted(labels_df.collect()) == [
            ("known", False),
            ("new", True),
            ("open", True),
        ]


class TestUploads:
    def test_adds_lineage_quarantines_rejects_and_reports_counts(
        self, spark, warehouse
    ):
        uploads = make_upload_rows(
            "dag_id,trans_num,amount\ntheirs,a,1.5\ntheirs,a,2\n,b,oops\n1,2,3,4\n", ""
        )
        audit_df = load_csv_with_lineage(
            warehouse, make_dataframe(spark, "csv_uploads", uploads), "t"
        )
        lineage_df = warehouse.read("t").select("execution_date", "dag_id", "task_id")
        assert lineage_df.collect() == [("2024-07-15 00:00:01", "daily", "copy")] * 2
        assert collect_as_map(warehouse.read("t_rejects"), "reason", "bad_column") == {
            "invalid": "amount",
            "surplus": None,
        }
        assert collect_as_map(
            warehouse.read("t_rejects"), "record_no", "raw_record"
        ) == {3: ",b,oops", 4: "1,2,3,4"}
        counts_df = audit_df.select(
            "upload_id", "rows_inserted", "rows_refused", "inserted_amount"
        )
        assert sorted(counts_df.collect()) == [(0, 2, 2, Decimal("3.5")), (1, 0, 0, 0)]

    def test_infers_schema_and_enforces_types_on_later_loads(self, spark, warehouse):
        def load_uploads(*texts, first_id):
            load_any_csv(
                warehouse,
                make_dataframe(
                    spark, "csv_uploads", make_upload_rows(*texts, first_id=first_id)
                ),
                "t",
            )
            loaded_df = warehouse.read("t").orderBy("upload_id", "record_no")
            return loaded_df.drop(
                "upload_id", "record_no", "execution_date", "dag_id", "task_id"
            )

        loaded_df = load_uploads(
            ",n,unit `price.eur`,N\n0,1,2,true\n",
            "n,unit `price.eur`,dag_id\n3,4.5,theirs\n",
            first_id=0,
        )
        assert dict(loaded_df.dtypes) == {
            "unnamed": "bigint",
            "n": "bigint",
            "unit `price.eur`": "double",
            "N_": "boolean",
        }
        assert loaded_df.collect() == [(0, 1, 2.0, True), (None, 3, 4.5, None)]

        loaded_df = load_uploads(
            "N,n,surplus\nfalse,5,007\ntrue,five,008\n", first_id=2
        )
        assert loaded_df.collect()[2:] == [(None, 5, None, False, "007")]
        assert collect_as_map(
            warehouse.read("t_rejects"), "record_no", "bad_column"
        ) == {2: "n"}

    def test_inferred_schema_preserves_numeric_precision(self, spark, warehouse):
        # The card numbers are synthetic.
        first_csv = "card,rate,tiny,n\n4000000000000000123,0.1,1e-400,1\n4000000000000000124,2e3,1,2\n12.0,1,2,3\n"
        second_csv = "card,rate,n\n0.25,1,1\n1,4000000000000000123,1\n1,1,4.5\n1,1,007\n5.00,0.30000000000000004,6.0\n"
        for upload_id, text in enumerate([first_csv, second_csv]):
            load_any_csv(
                warehouse,
                make_dataframe(
                    spark, "csv_uploads", make_upload_rows(text, first_id=upload_id)
                ),
                "t",
            )
        assert warehouse.read("t").orderBy("n").select(
            "card", "rate", "tiny"
        ).collect() == [
            (Decimal("4000000000000000123"), 0.1, "1e-400"),
            (Decimal("4000000000000000124"), 2000.0, "1"),
            (Decimal(12), 1.0, "2"),
            (Decimal(5), 0.1 + 0.2, None),
        ]
        assert collect_as_map(
            warehouse.read("t_rejects"), "record_no", "bad_column"
        ) == {1: "card", 2: "rate", 3: "n", 4: "n"}

    def test_raises_when_max_columns_is_exceeded(self, spark, warehouse):
        with pytest.raises(ValueError, match="max_columns=2"):
            load_any_csv(
                warehouse,
                make_dataframe(spark, "csv_uploads", make_upload_rows("a,b,c\n")),
                "t",
                max_columns=2,
            )


class TestScoring:
    @pytest.fixture(autouse=True)
    def table(self, spark, warehouse):
        rows = [
            dict(
                trans_num="judged",
                cc_num=1,
                cur_time=1,
                amount=Decimal(1),
                fraud_predict=True,
            ),
            dict(trans_num="large", cc_num=1, cur_time=2, amount=Decimal(500)),
            dict(trans_num="small", cc_num=1, cur_time=3, amount=Decimal(1)),
            dict(trans_num="blank", cc_num=1, cur_time=4),
            dict(trans_num="cardless", amount=Decimal(500)),
        ]
        warehouse.append_table(
            SCORING_TABLE,
            make_dataframe(spark, SCORING_TABLE, rows).repartitionByRange(5, KEY),
        )

    @staticmethod
    def verdicts(warehouse):
        return collect_as_map(
            warehouse.read(SCORING_TABLE), "trans_num", "fraud_predict"
        )

    def test_scores_by_transaction_and_reports_no_fraud_on_rerun(
        self, warehouse, store, large_amounts
    ):
        first_alert, second_alert = (
            scoring.score_pending(warehouse, store, large_amounts).alert.first()
            for _ in range(2)
        )
        assert self.verdicts(warehouse) == dict(
            judged=True, large=True, small=False, blank=None, cardless=True
        )
        assert (first_alert.n_scored, first_alert.message) == (
            3,
            ":rotating_light: FRAUD DETECT ! 2 suspects transactions.",
        )
        assert (second_alert.n_scored, second_alert.message) == (0, ALL_CLEAR_TEXT)

    def test_scoring_by_card_applies_latest_prediction_to_all_its_payments(
        self, warehouse, store, large_amounts
    ):
        run = scoring.score_pending(warehouse, store, large_amounts, key=CARD)
        assert self.verdicts(warehouse) == dict(
            judged=False, large=False, small=False, blank=False, cardless=None
        )
        assert run.alert.first().n_flagged == 2

    def test_retry_after_alert_failure_writes_predictions_and_alert(
        self, warehouse, store, large_amounts
    ):
        initial_predictions = self.verdicts(warehouse)
        with stopping_at(scoring.ALERTS):
            scoring.score_pending(warehouse, store, large_amounts)
        assert self.verdicts(warehouse) == initial_predictions
        scoring.score_pending(warehouse, store, large_amounts)
        assert [row.n_flagged for row in warehouse.read(scoring.ALERTS).collect()] == [
            2
        ]

    @pytest.mark.parametrize(
        "key, flagged", [(KEY, ["small"]), (CARD, ["large", "small", "blank"])]
    )
    def test_apply_scores_is_atomic_and_idempotent(
        self, spark, warehouse, key, flagged
    ):
        score_rows = [
            dict(score_id=n, trans_num="small", cc_num=1, predict=bool(n))
            for n in range(2)
        ]
        scores_df = make_dataframe(spark, "scored_payments", score_rows)
        initial_predictions = self.verdicts(warehouse)
        with patch.object(
            Warehouse, "_publish", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            scoring.apply_scores(warehouse, scores_df, key)
        assert self.verdicts(warehouse) == initial_predictions
        for _ in range(2):
            scoring.apply_scores(warehouse, scores_df, key)
            assert self.verdicts(warehouse) == initial_predictions | dict.fromkeys(
                flagged, True
            )
            assert warehouse.read(SCORING_TABLE).count() == 5

    def test_single_prediction_rewrites_only_one_file(self, spark, warehouse):
        for key in ("small", "large", "small"):
            files_before = set(warehouse.read(SCORING_TABLE).inputFiles())
            score_df = make_dataframe(
                spark,
                "scored_payments",
                [dict(score_id=1, trans_num=key, predict=True)],
            )
            scoring.apply_scores(warehouse, score_df)
            assert (
                len(files_before) > 2
                and len(files_before - set(warehouse.read(SCORING_TABLE).inputFiles()))
                == 1
            )
        assert self.verdicts(warehouse) == dict(
            judged=True, large=True, small=True, blank=None, cardless=None
        )
        active_dirs = {
            file.split("/")[-2] for file in warehouse.read(SCORING_TABLE).inputFiles()
        }
        assert not active_dirs & {
            path.split("/")[-1]
            for path in warehouse.unused_parts(SCORING_TABLE, timedelta(0))
        }

    def test_already_scored_files_are_not_rewritten(
        self, spark, warehouse, store, large_amounts
    ):
        scoring.score_pending(warehouse, store, large_amounts)
        scored_files = set(warehouse.read(SCORING_TABLE).inputFiles())
        warehouse.append_table(
            SCORING_TABLE,
            make_dataframe(
                spark, SCORING_TABLE, [dict(trans_num="next", amount=Decimal(1))]
            ),
        )
        scoring.score_pending(warehouse, store, large_amounts)
        assert self.verdicts(warehouse)["next"] is False
        assert scored_files < set(warehouse.read(SCORING_TABLE).inputFiles())

    def test_raises_on_unknown_model_or_missing_feature(
        self, warehouse, store, large_amounts
    ):
        with pytest.raises(LookupError):
            scoring.score_pending(warehouse, store, "mistyped")
        warehouse.ensure_table(
            "no_job",
            StructType([field for field in PAYMENT_SCHEMA if field.name != "job"]),
        )
        with pytest.raises(SignatureError, match="job"):
            scoring.score_pending(warehouse, store, large_amounts, table="no_job")
