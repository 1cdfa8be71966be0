"""CLI tests for crash recovery and idempotency of the star schema, repair and erasure jobs."""

import logging
from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.shop import HEADER
from tillworks.cli import main
from tillworks.plans import erasure, repair
from tillworks.plans.batch import BatchTables
from tillworks.plans.star import StarSchema


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through a job."""


def stop(*_):
    raise SimulatedCrash


def write_csv_export(path, *lines):
    path.write_text("\n".join([HEADER, *lines]))
    return f"--input={path}"


def test_surrogate_keys_are_stable_across_incremental_loads_and_reruns(
    spark, tmp_path, monkeypatch
):
    first_line = "T1,m,Lamp,,2,1,2024-02-28"
    output_arg = f"--output={tmp_path}/out"
    initial_arg = write_csv_export(
        tmp_path / "0.csv", first_line, "T2,z,Lamp,Home,3,1,2024-02-28"
    )
    delivery_arg = write_csv_export(
        tmp_path / "1.csv", first_line, "T3,a,Desk,Home,5,2,2024-03-01"
    )
    main(["star", initial_arg, output_arg])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StarSchema, "validate", stop)
        main(["star", delivery_arg, output_arg, "--delivery-no=1"])
    for _ in range(2):
        main(["star", delivery_arg, output_arg, "--delivery-no=1"])

    star = StarSchema(spark, f"{tmp_path}/out")
    assert sorted(collect_rows(star.member_totals())) == [
        ("category", 0, None, 1, 2),
        ("category", 1, "Home", 2, 13),
        ("customer", 1, "m", 1, 2),
        ("customer", 2, "z", 1, 3),
        ("customer", 3, "a", 1, 10),
        ("date", 20240228, "2024-02-28", 2, 5),
        ("date", 20240229, "2024-02-29", 0, 0),
        ("date", 20240301, "2024-03-01", 1, 10),
        ("product", 1, "Lamp", 2, 5),
        ("product", 2, "Desk", 1, 10),
    ]
    with pytest.raises(ValueError, match="No single product has the key 9"):
        star.validate(star.facts.read().replace(2, 9, "product_key"))


def test_repair_inserts_and_logs_each_row_once_after_crash_and_rerun(
    spark, tmp_path, monkeypatch
):
    outcomes = {
        "2024/1/5": (date(2024, 1, 5), "duplicate"),
        " 2024-2-29 23:59:59 ": (date(2024, 2, 29), "recovered"),
        "29-02-2024": (date(2024, 2, 29), "duplicate"),
        "2023-2-29": (None, "unrepairable"),
        "2024-3-1 24:00:00": (None, "unrepairable"),
        "2024-3/1": (None, "unrepairable"),
    }
    lines = [f"T,C,,K,4,1,{day}" for day in ("2024-01-05", *outcomes)] + [
        "T,C,,K,0,1,2024/7/7"
    ]
    quarantine_dir = f"{tmp_path}/held"
    output_arg = f"--output={tmp_path}/out"
    main(
        [
            "batch",
            write_csv_export(tmp_path / "raw.csv", *lines),
            output_arg,
            f"--quarantine={quarantine_dir}",
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(repair, "replace_derived_tables", stop)
        main(["repair", f"--input={quarantine_dir}", output_arg])
    for _ in range(2):
        main(["repair", f"--input={quarantine_dir}", output_arg])

    tables = BatchTables(spark, f"{tmp_path}/out")
    quarantine = repair.Quarantine(spark, quarantine_dir)
    log_rows = collect_rows(
        quarantine.log.read().select("transaction_date", "repaired_date", "outcome")
    )
    assert_same_rows(
        log_rows, [(raw_date, *outcome) for raw_date, outcome in outcomes.items()]
    )
    for clean_df in (tables.clean(), tables.by_category()):
        dates = sorted(row.transaction_date for row in clean_df.collect())
        assert dates == [date(2024, 1, 5), date(2024, 2, 29)]
    assert collect_rows(tables.curated("category_revenue")) == [("K", 8.0)]
    assert quarantine.rows.read().count() == len(lines) - 2


def test_erasure_recovers_all_rows_after_crash_during_overwrite(
    spark, tmp_path, monkeypatch, caplog
):
    orders = [("T1", "gone-1"), ("T2", "gone-1"), ("T3", "gone-2"), ("T1", "stays")]
    input_arg = write_csv_export(
        tmp_path / "raw.csv", *(f"{t},{c},Lamp,Café,4,1,2024-01-05" for t, c in orders)
    )
    output_dir = tmp_path / "shop"
    requests_path = f"{tmp_path}/listed"
    with caplog.at_level(logging.INFO, "tillworks"):
        main(["batch-flow", input_arg, f"--output={output_dir}"])
    assert "Served the figures of 4 clean rows" in caplog.text
    customer_ids = [("gone-1",), ("gone-1",), ("gone-2",), ("unknown",), (None,)]
    spark.createDataFrame(customer_ids, "customer_id string").write.parquet(
        requests_path
    )
    erase_args = [
        "erase",
        f"--input={requests_path}",
        f"--output={output_dir}",
        f"--serving={output_dir}/serving",
    ]

    def crash_during_overwrite(df, path):
        df.limit(1).write.mode("overwrite").parquet(path)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(erasure, "replace_parquet", crash_during_overwrite)
        main(erase_args)
    for _ in range(2):
        main(erase_args)
    tables = BatchTables(spark, str(output_dir))
    line_item = ("Lamp", "Café", 4.0, 1, date(2024, 1, 5), 4.0)
    for clean_df in (tables.clean(), tables.by_category()):
        assert_same_rows(
            collect_rows(clean_df),
            [("T1", "stays", *line_item), *[(None, None, *line_item)] * 3],
        )
    assert collect_rows(tables.curated("avg_transaction")) == [("stays", 4.0)]
    assert not any(
        b"gone-" in path.read_bytes()
        for path in output_dir.rglob("*")
        if path.is_file()
    )

    main(["batch-flow", input_arg, f"--output={output_dir}"])
    main(erase_args)
    assert "Erased 2 customers from 3 rows" in caplog.text
    (output_dir / "serving/forgotten.csv").write_text(
        "note,customer_id\nold export,gone-2\n"
    )
    with pytest.raises(RuntimeError, match="forgotten.csv still holds"):
        main(erase_args)
