"""Tests for reading rule sheets, country shards, databases, SQL extracts and warehouse exports."""

import csv
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from feetrace.catalog import QUERIES
from feetrace.plans.extracts import attempts_per_user
from feetrace.plans.stages import attempts_per_subscriber
from feetrace.sources.csv_format import WRITE_OPTIONS
from feetrace.sources.exports import ExportLanding
from feetrace.sources.rule_sheet import read_rules
from feetrace.sources.schemas import SCHEMAS
from feetrace.sources.tables import SourceError
from tests.compare import to_multiset, values
from tests.tables import make_account, make_dataframe, make_message, make_rule

SHEET_HEADER = [
    *(
        "country_code",
        "gateway",
        "operator_code",
        "service_identifier1",
        "service_identifier2",
    ),
    *("minimum_expected_transactions", "maximum_expected_transactions", "notes"),
]
# Synthetic test data: every string of one to three characters that are problematic in CSV.
CSV_EDGE_CASES = [
    "".join(chars) for n in (1, 2, 3) for chars in product('",\\\n\r #é', repeat=n)
]


def write_sheet(path, rows, header=SHEET_HEADER, line_end="\r\n", encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return path


class TestRuleSheet:
    @pytest.mark.parametrize(
        "line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
    )
    def test_preserves_cell_values_and_row_order(
        self, spark, tmp_path, configure, line_end, encoding
    ):
        configure({"spark.sql.files.maxPartitionBytes": "1000"})
        notes = [*CSV_EDGE_CASES, "NA", "007", "1.0", "null"]
        rows = [["NA", "", "", "", "", "", "", note] for note in notes] + [[""] * 8]
        path = write_sheet(
            tmp_path / "rules.csv", rows, line_end=line_end, encoding=encoding
        )
        rules = read_rules(spark, path)

        assert values(rules, "rule_order", "notes") == list(
            enumerate([*notes, "?"], start=1)
        )
        assert set(values(rules, "country_code", "gateway")) == {
            ("NA", "*"),
            ("*", "*"),
        }

    @pytest.mark.parametrize(
        "header, complaint",
        [
            (SHEET_HEADER[1:], "country_code"),
            (SHEET_HEADER[:6], "maximum_expected_transactions"),
            ([*SHEET_HEADER, "Frequency"], "Frequency"),
        ],
    )
    def test_rejects_invalid_header(self, spark, tmp_path, header, complaint):
        with pytest.raises(SourceError, match=complaint):
            read_rules(spark, write_sheet(tmp_path / "rules.csv", [], header))

    @pytest.mark.parametrize(
        "record, complaint",
        [
            ("GR,,,,,,,a,b", "9 cells"),
            ("GR,,", "3 cells"),
            ('GR,,,,,,,"open', "misplaced quote"),
        ],
    )
    def test_rejects_malformed_record(self, spark, tmp_path, record, complaint):
        path = write_sheet(tmp_path / "rules.csv", [["GR"] * 8])
        path.write_bytes(path.read_bytes() + record.encode())
        with pytest.raises(SourceError, match=complaint):
            read_rules(spark, path)

    def test_rejects_multiple_files_because_order_is_undefined(self, spark, tmp_path):
        write_sheet(tmp_path / "one.csv", [])
        write_sheet(tmp_path / "two.csv", [])
        with pytest.raises(SourceError, match="single file"):
            read_rules(spark, tmp_path)


class TestBrokenSources:
    @pytest.mark.parametrize(
        "name, table, column",
        [
            ("platform_a_extract", "a_account", "status"),
            ("platform_b_extract", "b_operator", "country_code"),
            ("schedule_extract", "a_sub_schedule", "price"),
            ("attempts_per_user", "billing_transactions", "tariff"),
            ("weekly_review_csv", "billing_transactions", "tariff"),
            ("review_sheet_publish", "billing_transactions", "ts"),
            ("weekly_review_backfill", "billing_transactions", "tariff"),
        ],
    )
    def test_writes_no_output_when_column_is_missing(
        self, spark, tables, tmp_path, name, table, column
    ):
        folder = tables(
            a_account=[make_account(1)], billing_transactions=[make_message()]
        )
        path = f"{folder}/{table}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
        with pytest.raises(SourceError, match=column):
            QUERIES[name](spark, folder, output=tmp_path)
        assert not list(tmp_path.iterdir())

    def test_rerun_succeeds_after_source_is_fixed(self, spark, tables, tmp_path):
        (tmp_path / "broken" / "billing_transactions.parquet").mkdir(parents=True)
        with pytest.raises(SourceError, match="no files"):
            attempts_per_user(spark, tmp_path / "broken", output=tmp_path)
        result_df = attempts_per_user(
            spark, tables(billing_transactions=[make_message()]), output=tmp_path
        )
        assert values(result_df, "total_transactions") == [1]


class TestExports:
    @staticmethod
    def export(spark, rows, input_dir):
        exported_df = make_dataframe(spark, "billing_transactions", rows)
        exported_df.write.mode("append").options(**WRITE_OPTIONS).csv(str(input_dir))
        return exported_df

    def test_load_preserves_strings_and_is_idempotent(self, spark, tmp_path):
        landing = ExportLanding(spark, tmp_path / "landing")
        input_dir = tmp_path / "inbox"
        timestamp = datetime(2023, 10, 1, 2, 15, 0, 999_999)
        rows = [
            make_message(timestamp, dnstatus=text)
            for text in [*CSV_EDGE_CASES, "", None]
        ]
        exported_df = self.export(spark, rows + rows[:1], input_dir)
        landing.load(input_dir)
        landing.load(input_dir)
        assert to_multiset(
            landing.accepted().select(exported_df.columns).collect()
        ) == to_multiset(exported_df.collect())

        self.export(spark, [make_message(country_code="BE")], input_dir)
        landing.load(input_dir)
        assert landing.accepted().count() == len(rows) + 2
        assert (
            tmp_path / "landing/rows/outcome=accepted/country=BE/day=2024-01-08"
        ).is_dir()

    def test_quarantines_invalid_records_with_first_validation_error(
        self, spark, tmp_path
    ):
        landing = ExportLanding(spark, tmp_path / "landing")
        input_dir = tmp_path / "inbox"
        rows = [
            make_message(None, trx_id=1, country_code=None),
            make_message(trx_id=2, country_code="gr", tariff=None),
            make_message(trx_id=3, tariff=None, msisdn=None),
            make_message(trx_id=4, msisdn=None),
            make_message(trx_id=5, msisdn=None, tracking_id="t"),
        ]
        self.export(spark, rows, input_dir)
        # This record is deliberately truncated.
        (input_dir / "cut.csv").write_text(
            ",".join(SCHEMAS["billing_transactions"].names) + "\n6,GR\n"
        )
        landing.load(input_dir)

        assert values(landing.accepted(), "trx_id") == [5]
        assert values(landing.quarantined(), "trx_id", "outcome") == [
            (1, "no_time"),
            (2, "no_country"),
            (3, "no_tariff"),
            (4, "no_subscriber"),
            (6, "malformed"),
        ]
