"""CLI tests for the batch pipeline, using a small CSV export with hand-computed results."""

import csv
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.shop import DIRTY_CSV, HEADER
from tillworks.cli import main
from tillworks.plans.batch import BatchTables, run_batch
from tillworks.plans.deliveries import Warehouse
from tillworks.queries import sql
from tillworks.session import default_settings
from tillworks.sources.tables import load_table


def write_csv_export(path: Path, lines: list[str]) -> str:
    path.write_text("\n".join(lines))
    return str(path)


def served(table_dir: Path) -> list[list[str]]:
    """Read a serving table's CSV files in filename order and return the header, then all rows."""
    paths = sorted(table_dir.glob("*.csv"))
    files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
    return [files[0][0], *(row for file in files for row in file[1:])]


def test_batch_job_returns_row_counts_and_prints_results(spark, tmp_path, capsys):
    counts = run_batch(
        spark, write_csv_export(tmp_path / "raw.csv", DIRTY_CSV), str(tmp_path / "out")
    )
    assert counts == (16, 5, 11)
    clean_df = BatchTables(spark, str(tmp_path / "out")).clean()
    clean_ids = sorted(row.transaction_id for row in clean_df.collect())
    assert clean_ids == ["T01", "T01", "T02", "T03", "T15"]
    stdout = capsys.readouterr().out
    assert (
        stdout.index("Laptop") < stdout.index("Computing") < stdout.index("Accessories")
    )


def test_batch_flow_writes_sorted_rankings_on_every_run(spark, as_if_large, tmp_path):
    args = [
        "--input",
        write_csv_export(tmp_path / "raw.csv", DIRTY_CSV),
        "--output",
        str(tmp_path),
    ]
    for _ in range(2):
        main(["batch-flow", *args])
        assert served(tmp_path / "serving/total_revenue") == [
            ["total_revenue"],
            ["4632.0"],
        ]
        assert served(tmp_path / "serving/top_products") == [
            ["product", "total_quantity"],
            ['Mouse 3", grey', "4"],
            ["Laptop", "3"],
            ["Phone", "3"],
            ["", "3"],
        ]
        assert served(tmp_path / "serving/category_revenue") == [
            ["category", "category_revenue"],
            ["Computing", "3000.0"],
            ["Electronics", "1500.0"],
            ["Accessories", "102.0"],
            ["", "30.0"],
        ]
        averages = served(tmp_path / "serving/avg_transaction")[1:]
        assert sorted(averages) == [["C1", "1500.0"], ["C2", "66.0"], ["C3", "1500.0"]]
        assert [
            row[0] for row in served(tmp_path / "reports/category_chart")[1:]
        ] == list("1234")


def test_rerun_removes_stale_partitions_even_with_dynamic_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    rerun_lines = [HEADER, "T9,C9,Kite,Toys,Infinity,2147483647,2024-05-01"]
    with default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for lines in (DIRTY_CSV, rerun_lines):
            main(
                [
                    "batch",
                    "--input",
                    write_csv_export(tmp_path / "raw.csv", lines),
                    "--output",
                    output_dir,
                ]
            )
    tables = BatchTables(spark, output_dir)
    partition_dirs = Path(tables.by_category_path).glob("category_folder=*")
    assert [path.name for path in partition_dirs] == ["category_folder=Toys"]
    assert {row.row_count for row in tables.describe().collect()} == {1}


def test_interrupted_or_replayed_deliveries_load_exactly_once(
    spark, awkward_dir, tmp_path
):
    deliveries_df = load_table(spark, awkward_dir, "transaction_deliveries")

    def get_delivery(delivery_no):
        return deliveries_df.filter(f"delivery_no = {delivery_no}").drop("delivery_no")

    def load_delivery(delivery_no):
        Warehouse(spark, str(tmp_path)).load(get_delivery(delivery_no), delivery_no)

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(load_table(spark, awkward_dir, "raw_transactions"), None)
    load_delivery(-3)
    (tmp_path / "restatements/tier=0/version=-3/_SUCCESS").unlink()
    load_delivery(-3)
    warehouse.merge_clean(get_delivery(0), 0)
    load_delivery(9)
    load_delivery(0)
    with pytest.raises(ValueError, match="after delivery 9"):
        load_delivery(5)

    for actual_df, query_name in [
        (warehouse.clean_rows(), "incremental_clean_merge"),
        (warehouse.customer_averages(), "incremental_customer_upsert"),
        (warehouse.restatements.read(), "incremental_revenue_restatement"),
    ]:
        assert_same_rows(
            collect_rows(actual_df),
            sql_rows(awkward_dir, sql.load_statements()[query_name]),
        )
