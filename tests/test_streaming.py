"""Tests for streaming jobs covering restarts, batch replays and incremental file arrival."""

import json
import math
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from tillworks.cli import main
from tillworks.functions.times import DAY
from tillworks.plans.batch import overwrite_clean_table
from tillworks.plans.compaction import describe_compacted, read_compacted
from tillworks.plans.snapshot import dashboard_snapshot
from tillworks.queries import live, sql, streams
from tillworks.schemas import PURCHASE, RAW_TRANSACTION
from tillworks.sources.landed import read_landed
from tillworks.sources.tables import load_table
from tillworks.streaming import products
from tillworks.streaming.dashboard import (
    PanelTable,
    current_panels,
    run_live_flow,
    start_dashboard,
)
from tillworks.streaming.files import watch_parquet
from tillworks.streaming.ingest import start_ingest
from tillworks.streaming.jobs import STREAMING_JOBS
from tillworks.streaming.replay import (
    ReplayWorkspace,
    split_into_batches,
    stage_in_order,
)
from tillworks.streaming.sinks import DRAIN, Trigger
from tillworks.streaming.spans import coalesce_spans, build_time_range_filter

STATEMENT_BY_JOB = {
    "dashboard": "live_metrics_refresh",
    "buckets": "stream_tumbling_revenue",
    "cities": "stream_sliding_city_revenue",
    "leaders": "stream_hourly_top_products",
    "profiles": "stream_user_totals_upsert",
    "sessions": "stream_user_sessions",
    "city-hops": "stream_city_hop_alerts",
    "spikes": "stream_revenue_spikes",
    "dedupe": "stream_dedupe_purchases",
}


def uncommit_last_batch(checkpoint_dir: str | Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a micro-batch wrote its output."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stream_options(base_dir: Path) -> list[str]:
    (base_dir / "input").mkdir()
    return [
        *(f"--{name}={base_dir / name}" for name in ("input", "output", "checkpoint")),
        "--drain",
    ]


def write_purchase_file(
    base_dir: Path, file_name: str, second: int, price: float
) -> None:
    timestamp = f"2024-01-01 00:00:{second:02}"
    purchase = {"user_id": 1, "price": price, "city": "A", "timestamp": timestamp}
    (base_dir / "input" / file_name).write_text(json.dumps(purchase))


@pytest.mark.parametrize("name", STATEMENT_BY_JOB)
def test_result_is_unaffected_by_arrival_order_and_batch_replay(
    spark, awkward_dir, name
):
    job = STREAMING_JOBS[name]
    replay = ReplayWorkspace(spark)
    purchases_df = load_table(spark, awkward_dir, "landed_purchases")
    files = stage_in_order(
        purchases_df, F.xxhash64(*purchases_df.columns) % 1000, replay.staging, 4
    )
    stream_df = watch_parquet(spark, replay.inbox, files_per_batch=1)
    for file_batch in split_into_batches(files, 2):
        replay.deliver(file_batch)
        job.start(stream_df, replay.output, replay.checkpoint, DRAIN).awaitTermination()
        uncommit_last_batch(replay.checkpoint)
    statement = sql.load_statements()[STATEMENT_BY_JOB[name]]
    assert_matches_sql(job.read(spark, replay.output), awkward_dir, statement)


def test_time_range_filter_stays_selective_with_outlier_timestamp(spark):
    def create_timestamp_df(*timestamps):
        rows = [(datetime.fromisoformat(timestamp),) for timestamp in timestamps]
        return spark.createDataFrame(rows, "time timestamp_ntz")

    batch_df = create_timestamp_df(
        "1970-01-01 00:00", "2025-06-17 23:00", "2025-06-18 01:00"
    )
    expected_df = create_timestamp_df(
        "1970-01-01 00:01", "2025-06-17 22:59", "2025-06-18 01:01"
    )
    stored_df = expected_df.union(
        create_timestamp_df("1970-01-01 00:02", "2024-01-01 00:00", "2025-06-18 01:02")
    )
    assert_same_rows(
        collect_rows(
            stored_df.filter(build_time_range_filter(batch_df, "time", margin=60))
        ),
        collect_rows(expected_df),
    )
    assert stored_df.filter(
        build_time_range_filter(create_timestamp_df(), "time")
    ).isEmpty()
    spans = [(day * DAY, day * DAY + 1) for day in (0, 3, 50, 54, 90)]
    assert coalesce_spans(spans, limit=2) == [
        (0, 3 * DAY + 1),
        (50 * DAY, 90 * DAY + 1),
    ]


def test_time_range_filter_does_not_match_whole_day_for_late_row(spark):
    hours_df = spark.range(24).selectExpr(
        "id", "make_timestamp_ntz(2025, 6, 17, id, 0, 0) AS time"
    )
    filtered_df = hours_df.filter(
        build_time_range_filter(hours_df.filter("id IN (0, 23)"), "time", margin=3600)
    )
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 22, 23]


def test_late_event_updates_only_its_own_state_row(spark, tmp_path):
    landed_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    history = [
        (n % 50, "P", 1.0, "A", f"2024-01-0{1 + n % 3} 13:00:00") for n in range(150)
    ]
    job = STREAMING_JOBS["city-hops"]
    state_rows_updated = []
    for rows in (history, [(7, "P", 1.0, "B", "2024-01-01 12:55:00")]):
        spark.createDataFrame(rows, PURCHASE).write.mode("append").parquet(landed_dir)
        query = job.start(
            watch_parquet(spark, landed_dir), output_dir, checkpoint_dir, DRAIN
        )
        query.awaitTermination()
        state_rows_updated.append(query.lastProgress.stateOperators[0].numRowsUpdated)
    assert state_rows_updated == [150, 1]
    assert collect_rows(
        job.read(spark, output_dir).select("user_id", "other_city")
    ) == [(7, "B")]


def test_ingest_reads_one_file_per_batch_and_each_file_name_once(spark, tmp_path):
    options = stream_options(tmp_path)
    for i in range(3):
        write_purchase_file(tmp_path, f"{i}.json", i, 10)
    query = start_ingest(
        spark, *(option.split("=")[1] for option in options[:3]), DRAIN
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]

    uncommit_last_batch(tmp_path / "checkpoint")
    write_purchase_file(tmp_path, "0.json", 0, 999)
    write_purchase_file(tmp_path, "3.json", 3, 20)
    main(["ingest", *options])
    landed_df = read_landed(spark, str(tmp_path / "output"))
    assert sorted(row.price for row in landed_df.collect()) == [10, 10, 10, 20]


def test_live_flow_updates_bucket_with_late_data_and_matches_snapshot(
    spark, tmp_path, capsys
):
    def get_panel_values(name):
        panel_df = (
            current_panels(spark, output_dir)
            .filter(F.col("panel") == name)
            .orderBy("position")
        )
        return [row.value for row in panel_df.collect()]

    options = stream_options(tmp_path)
    output_dir = str(tmp_path / "output")
    assert get_panel_values("total_transactions") == [0]
    write_purchase_file(tmp_path, "a.json", 7, 10.5)
    write_purchase_file(tmp_path, "b.json", 41, 20)
    main(["live-flow", *options])
    assert get_panel_values("trend") == [10.5, 0, 0, 0, 20]

    write_purchase_file(tmp_path, "late.json", 1, 5)
    main(["live-flow", *options])
    assert get_panel_values("trend") == [15.5, 0, 0, 0, 20]
    snapshot_df = dashboard_snapshot(spark, f"{output_dir}/landed")
    assert_same_rows(
        collect_rows(current_panels(spark, output_dir)), collect_rows(snapshot_df)
    )

    main(["current", "dashboard", "--input", output_dir])
    assert "|3|$35|$11|1|" in capsys.readouterr().out.replace(" ", "")


def test_dashboard_refresh_writes_only_changed_rows(spark, tmp_path):
    landed_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    history_df = spark.range(365).selectExpr(
        "id AS user_id",
        "string(id) AS product",
        "2D AS price",
        "string(id % 5) AS city",
        "date_add(DATE '2023-01-01', int(id)) || ' 12:00:00' AS timestamp",
    )
    for purchases_df in (history_df, history_df.filter("user_id = 100")):
        purchases_df.write.mode("append").parquet(landed_dir)
        start_dashboard(
            spark, landed_dir, output_dir, checkpoint_dir, DRAIN
        ).awaitTermination()
    changes_df = PanelTable(spark, output_dir).changes(1).select("panel", "revenue")
    assert dict(collect_rows(changes_df)) == {
        "city": 148,
        "product": 4,
        "trend": 4,
        "latest": None,
    }
    assert changes_df.count() == 4


def test_live_flow_refreshes_until_ingest_query_stops(spark, tmp_path):
    paths = [option.split("=")[1] for option in stream_options(tmp_path)[:3]]
    write_purchase_file(tmp_path, "a.json", 7, 10.5)
    first_commit_file = tmp_path / "checkpoint/dashboard/commits/0"
    with ThreadPoolExecutor(1) as pool:
        flow_future = pool.submit(
            run_live_flow, spark, *paths, Trigger(interval="200 milliseconds")
        )
        deadline = time.monotonic() + 120
        while not (
            first_commit_file.exists()
            or flow_future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)
        ingest_query_id = json.loads(
            (tmp_path / "checkpoint/landing/metadata").read_text()
        )["id"]
        spark.streams.get(ingest_query_id).stop()
        flow_future.result()
    assert spark.streams.active == []
    assert (
        current_panels(spark, paths[1]).filter("panel = 'total_revenue'").first().value
        == 10.5
    )


def test_crash_between_landing_and_quarantine_writes_loses_no_lines(spark, tmp_path):
    options = stream_options(tmp_path)
    (tmp_path / "input/a b+c.json").write_text("\n".join(shop.MALFORMED_JSON))
    main(["follow", "validate", *options])
    uncommit_last_batch(tmp_path / "checkpoint")
    (tmp_path / "output/quarantine/tier=0/version=0/_SUCCESS").unlink()
    main(["follow", "validate", *options])
    main(
        [
            "current",
            "validate",
            f"--input={tmp_path}/output",
            f"--output={tmp_path}/verdicts",
        ]
    )
    expected = {"malformed": 2, "bad_user": 2, "bad_price": 1, "ok": 1}
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/verdicts")),
        [("a b+c.json", verdict, count) for verdict, count in expected.items()],
    )


def test_categories_job_enriches_purchases_from_clean_table(spark, tmp_path):
    options = stream_options(tmp_path)
    with pytest.raises(SystemExit, match="needs --clean"):
        main(["follow", "categories", *options])

    raw_df = spark.createDataFrame(
        [("T", "C", "Kite", "Toys", 1.0, 1, "2024-01-01")], RAW_TRANSACTION
    )
    overwrite_clean_table(raw_df, f"{tmp_path}/clean")
    purchases = [
        (1, product, 4.0, None, None)
        for product in ("Kite", "Kite", "kite", None, None)
    ]
    spark.createDataFrame(purchases, PURCHASE).write.mode("append").parquet(
        f"{tmp_path}/input"
    )
    main(["follow", "categories", f"--clean={tmp_path}/clean", *options])
    totals_df = STREAMING_JOBS["categories"].read(spark, f"{tmp_path}/output")
    assert_same_rows(
        collect_rows(totals_df), [(None, "Toys", 2, 8.0), (None, None, 3, 12.0)]
    )


def test_clean_job_deduplicates_rows_across_files_and_replays(spark, tmp_path):
    options = stream_options(tmp_path)
    for name, lines in (
        ("first.csv", shop.DIRTY_CSV[:4]),
        ("again.csv", shop.DIRTY_CSV),
    ):
        (tmp_path / "input" / name).write_text("\n".join(lines))
        main(["follow", "clean", *options])
        uncommit_last_batch(tmp_path / "checkpoint")
    totals_df = STREAMING_JOBS["clean"].read(spark, str(tmp_path / "output"))
    revenue = {row.category: row.total_revenue for row in totals_df.collect()}
    assert revenue == {
        "Computing": 3000,
        "Electronics": 1500,
        "Accessories": 102,
        None: 30,
    }


def test_backlog_is_processed_oldest_first_at_rate_limit(spark, sample_dir):
    backlog = sql_rows(
        sample_dir,
        "SELECT file_name, max(arrived_at), count(*) FILTER (trim(line) != '') "
        "FROM purchase_json_lines GROUP BY ALL",
    )
    stats_by_file = {
        row.file_name: row
        for row in streams.stream_rate_limit(spark, sample_dir).collect()
    }
    file_limit = math.ceil(len(backlog) / 8)
    assert {(name, file_limit, row_count) for name, _, row_count in backlog} == {
        (row.file_name, row.file_limit, row.landed_rows)
        for row in stats_by_file.values()
    }
    batches = sorted(
        (arrived_at, stats_by_file[name].batch_no) for name, arrived_at, _ in backlog
    )
    assert [batch_no for _, batch_no in batches] == [
        n // file_limit for n in range(len(backlog))
    ]


def test_backlog_includes_old_files_and_counts_blank_files_toward_limit(
    spark, tmp_path
):
    files = {"z.json": ["{}", "cut off {"], "blank.json": [""], "_a.json": ["", "{}"]}
    rows = [
        (name, line_no, line, datetime(2000 + 10 * file_index, 1, 1))
        for file_index, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, 1)
    ]
    file_stats_df = streams.stream_rate_limit(
        spark, shop.write_tables(tmp_path, purchase_json_lines=rows)
    )
    assert_same_rows(
        collect_rows(file_stats_df), [("z.json", 1, 0, 2), ("_a.json", 1, 2, 1)]
    )


def test_merge_counters_bounds_size_and_error_across_batches(spark):
    rng, max_counters = random.Random(1), 10
    purchases = sorted(f"p{int(rng.paretovariate(0.7))}" for _ in range(3000))
    summary = []
    for start in range(0, len(purchases), 700):
        batch = [(name,) for name in [None, *purchases[start : start + 700]]]
        merged_df = products.merge_counters(
            spark.createDataFrame(summary, "product string, purchases long"),
            spark.createDataFrame(batch, "product string"),
            max_counters,
        )
        summary = collect_rows(merged_df)
        assert len(summary) <= max_counters + 1
    estimates = dict(summary)
    assert estimates[None] == len(purchases)
    for name, count in Counter(purchases).items():
        assert 0 <= count - estimates.get(name, 0) <= len(purchases) / max_counters


def test_heavy_hitter_estimates_are_within_error_bounds(spark, sample_dir):
    counts = Counter(
        name for (name,) in sql_rows(sample_dir, "SELECT product FROM landed") if name
    )
    total = counts.total()
    estimates = dict(collect_rows(streams.stream_heavy_products(spark, sample_dir)))
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir, tmp_path
):
    expected = sql_rows(
        awkward_dir,
        "SELECT event_time::DATE, count(*), sum(amount), min(landed_at), max(landed_at), 1 "
        "FROM landed GROUP BY ALL",
    )
    assert_same_rows(
        collect_rows(live.compact_landed_purchases(spark, awkward_dir)), expected
    )

    landed_dir = str(tmp_path / "landed")
    compacted_dir = str(tmp_path / "compact")
    purchases_df = load_table(spark, awkward_dir, "landed_purchases")
    purchases_df.repartition(12).write.parquet(landed_dir)
    for _ in range(2):
        main(["compact", "--input", landed_dir, "--output", compacted_dir])
    assert_same_rows(collect_rows(describe_compacted(spark, compacted_dir)), expected)
    assert_same_rows(
        collect_rows(read_compacted(spark, compacted_dir).drop("event_date")),
        collect_rows(purchases_df),
    )
