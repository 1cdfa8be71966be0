"""Tests for running reports from the CLI against stored job output."""

import pytest
from pyspark.errors import AnalysisException

from tests.compare import collect_rows
from tests.shop import DIRTY_CSV
from tillworks.cli import main
from tillworks.plans.batch import overwrite_clean_table
from tillworks.session import default_settings
from tillworks.sources.tables import load_table


@pytest.fixture(scope="module")
def clean_path(spark, awkward_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("clean"))
    overwrite_clean_table(load_table(spark, awkward_dir, "raw_transactions"), path)
    return path


def test_csv_audit_detects_header_in_file_split_across_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(["", *DIRTY_CSV]))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        main(
            [
                "report",
                "csv-audit",
                f"--input={tmp_path}/export.csv",
                f"--output={tmp_path}/out",
            ]
        )
    audit_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_rows(audit_df.drop("file_name")) == [(True, 16, 1, 1, 3, 3)]


@pytest.mark.parametrize("name", ["recommendations", "repeat-purchases"])
def test_predictions_from_full_history_cover_every_customer(
    spark, clean_path, tmp_path, name
):
    def read_customer_ids(path):
        return set(collect_rows(spark.read.parquet(path).select("customer_id")))

    main(["report", name, "--input", clean_path, "--output", f"{tmp_path}/out"])
    # The guest account has purchased every product, so it gets no recommendations.
    assert read_customer_ids(f"{tmp_path}/out") | {("guest",)} == read_customer_ids(
        clean_path
    )


def test_report_does_not_overwrite_existing_directory(spark, clean_path, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["report", "cohorts", "--input", clean_path, "--output", str(tmp_path)])


def test_query_command_prints_preview(spark, awkward_dir, capsys):
    main(["query", "cleaning_funnel", "--input", awkward_dir])
    assert "rows_removed" in capsys.readouterr().out
