from __future__ import annotations

from pathlib import Path

import pytest

from crashcast.cli import main
from crashcast.jobs import reports
from crashcast.plans.dashboard_sql import CHART, DAY_TILES, MAP_POINTS
from crashcast.plans.defaults import CHART_START, CUTOFF
from crashcast.session import shared_folder
from crashcast.sources.tables import table_path
from tests.builders import add_table_file, make_crash, make_df, page, record, request
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def run(warehouse):
    return lambda command: main(["--warehouse", warehouse.root, *command.split()])


@pytest.fixture
def result(spark, run, tmp_path_factory):
    def run_and_collect(command: str) -> list[tuple]:
        output = tmp_path_factory.mktemp("output") / "rows"
        run(f"--output {output} {command}")
        return collect_rows(spark.read.parquet(str(output)))

    return run_and_collect


def test_end_to_end_from_init_to_forecast(warehouse, run, result, tmp_path, capsys):
    pages = [
        page("crashes", f"2025-05-0{n}", [record(n, f"2025-05-0{n}")] * n)
        for n in (1, 2)
    ]
    add_table_file(
        tmp_path,
        "feed_responses",
        [*pages, page("crashes", "2025-05-03", "", status=500)],
    )
    for table, rows in {
        "crashes": [make_crash(9, "2025-04-01")],
        "person": [],
        "predictions": [],
    }.items():
        add_table_file(tmp_path, table, rows)

    run(f"init --copy-from {tmp_path}")
    with pytest.raises(SystemExit, match="1 day"):
        run(
            f"backfill crashes 2025-05-01 2025-05-03 --pages {table_path(str(tmp_path), 'feed_responses')}"
        )
    run(f"init --copy-from {tmp_path}")
    assert [row[2:] for row in sorted(result("loads crashes"))] == [
        ("loaded", True)
    ] * 2 + [("failed", False)]
    run("delete-day crashes 2025-04-01")
    run("train --run-date 2025-08-01")

    assert warehouse.table("crashes").read().count() == 3
    assert [str(row.ds) for row in warehouse.predictions().read().collect()] == [
        "2025-05-03"
    ]
    assert "yhat_upper" in capsys.readouterr().out
    (published,) = warehouse.predictions().read().collect()
    assert (
        sorted(result("score 2025-05-03 2030-1-1 --run-date 2025-08-01"))[0]
        == published
    )
    assert not result("score 2025-05-03 --run-date 2025-08-02")
    review_rows = sorted(result("review --run-date 2025-08-01"))
    assert [row[1:3] for row in review_rows] == [(False, 1), (False, 2), (True, None)]
    run("compact crashes")
    assert warehouse.table("current_crashes").read().count() == 2


def test_reports_read_from_warehouse(warehouse, run, result, sample_dir):
    run(f"init --copy-from {sample_dir}")
    for command, statement in {
        "tiles": DAY_TILES,
        f"chart {CHART_START}": CHART,
        "map": MAP_POINTS,
    }.items():
        assert_same_rows(
            result(f"{command} --day {CUTOFF}"), run_sql(sample_dir, statement)[1]
        )
    run("build-map")
    map_points_df = reports.get_map_points(warehouse, CUTOFF)
    assert_same_rows(collect_rows(map_points_df), run_sql(sample_dir, MAP_POINTS)[1])
    assert all(
        "/map_layer/by_month=2025-06-01/" in file for file in map_points_df.inputFiles()
    )
    run(f"delete-day crashes {CUTOFF}")
    assert not result(f"map --day {CUTOFF}")


def test_prints_full_result_or_exits_when_over_row_limit(
    sample_dir, capsys, monkeypatch
):
    main(["query", "actual_vs_forecast", sample_dir])
    assert (
        capsys.readouterr().out.count("|2025-")
        == len(run_sql(sample_dir, CHART)[1])
        > 100
    )
    monkeypatch.setattr("crashcast.cli.SHOWN_ROWS", 100)
    with pytest.raises(SystemExit, match="--output"):
        main(["query", "actual_vs_forecast", sample_dir])


def test_follow_cleans_up_intermediate_results(spark, warehouse, run, tmp_path):
    shared_dir = Path(shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    for collision_id in (1, 2):
        run(
            f"follow severity_totals {add_table_file(tmp_path, 'crashes', [make_crash(collision_id)])}"
        )
    assert warehouse.table("severity_totals").read().first().collisions == 2
    assert set(shared_dir.iterdir()) == paths_before


def test_daily_run_exits_on_feed_failure_and_succeeds_on_retry(
    warehouse, run, tmp_path
):
    command = f"daily-run --run-date 2025-08-01 --pages {table_path(str(tmp_path), 'feed_responses')}"
    run("init")
    pages = [
        page("crashes", "2025-07-26", []),
        page("person", "2025-07-26", "", status=500),
    ]
    add_table_file(tmp_path, "feed_responses", pages)
    with pytest.raises(SystemExit, match="could not fetch person"):
        run(command)
    add_table_file(
        tmp_path,
        "feed_responses",
        [page("person", "2025-07-26", [{}], fetched="2025-08-01T09:00")],
    )
    run(command)
    assert warehouse.table("person").read().count() == 1


def test_merge_upserts_updated_record_and_reports_failed_day(
    spark, warehouse, run, tmp_path
):
    warehouse.table("crashes").overwrite(
        make_df(spark, "crashes", [make_crash(1, "2025-05-01")] * 2 + [make_crash(2)])
    )
    updated_page = page(
        "crashes", "2025-05-01", [record(1, "2025-05-01", number_of_persons_killed="1")]
    )
    add_table_file(
        tmp_path,
        "feed_responses",
        [updated_page, page("crashes", "2025-05-02", "", status=500)],
    )
    with pytest.raises(SystemExit, match="1 day"):
        run(
            f"merge crashes 2025-05-01 2025-05-02 --pages {table_path(str(tmp_path), 'feed_responses')}"
        )
    merged_df = (
        warehouse.table("merged_crashes")
        .read()
        .select("collision_id", "number_of_persons_killed")
    )
    assert sorted(collect_rows(merged_df)) == [(1, 1), (2, 0)]


def test_backfilled_forecasts_match_scheduled_run_per_zip_code(
    spark, warehouse, result
):
    rows = [
        make_crash(n, f"2025-05-{n % 20 + 1:02}", zip_code=f"00{n % 3}")
        for n in range(200)
    ]
    warehouse.table("crashes").overwrite(make_df(spark, "crashes", rows))
    backfilled = result("backfill-forecasts 2025-05-10 2025-05-11 --by zip_code")
    assert warehouse.predictions(["zip_code"]).read().count() == len(backfilled) == 6
    scheduled = result("train --run-date 2025-07-11 --by zip_code")
    assert_same_rows([row for row in backfilled if row[1].day == 11], scheduled)


def test_queued_backfill_then_schema_evolution_training_and_serving(
    warehouse, run, result, tmp_path
):
    days = ["2025-05-01", "2025-05-02"]
    add_table_file(
        tmp_path,
        "feed_responses",
        [page("crashes", ds, [record(1, ds, zip_code="001", cars="2")]) for ds in days],
    )
    backfill_request = {
        "backfill_id": 1,
        "table_name": "crashes",
        "start_date": "2025-4-1",
        "end_date": days[1],
        "dryrun": False,
    }
    add_table_file(tmp_path, "backfill_requests", [backfill_request])
    add_table_file(
        tmp_path, "score_requests", [request(1, '{"feature_1":"2025-05-03"}')]
    )
    pages_path, queue_path, score_requests_path = (
        table_path(str(tmp_path), name)
        for name in ("feed_responses", "backfill_requests", "score_requests")
    )

    run("init")
    assert result(f"run-queue {queue_path} --since {days[0]} --pages {pages_path}") == [
        (1, "run", 2, 0, 30, 2, 0)
    ]
    run(f"add-columns crashes cars INT --pages {pages_path}")
    assert [row.cars for row in warehouse.table("crashes").read().collect()] == [2, 2]
    run("train --run-date 2025-08-01 --by zip_code")
    assert [
        (row[1], row[4])
        for row in result(f"answer {score_requests_path} --run-date 2025-08-01")
    ] == [("ok", 1.0)]


def test_query_accepts_options_and_runs_without_warehouse(tmp_path, capsys):
    folder = add_table_file(
        tmp_path,
        "crashes",
        [make_crash(n, f"2025-03-0{n}", zip_code="001") for n in (1, 2, 3)],
    )
    main(
        [
            "query",
            "series_head_tail",
            folder,
            "--set",
            "cutoff=2025-3-2",
            "--set",
            "days=1",
        ]
    )
    stdout = capsys.readouterr().out
    assert [stdout.count(f"2025-03-0{n}") for n in (1, 2, 3)] == [1, 1, 0]
    with pytest.raises(SystemExit, match="no option end; it has cutoff, days"):
        main(["query", "series_head_tail", folder, "--set", "end=2025-03-02"])
    with pytest.raises(SystemExit):
        main(["init"])


def test_dry_run_does_not_require_source(run, capsys):
    run("backfill person 2025-05-01 2025-05-02 --dry-run")
    assert capsys.readouterr().out.count("dry_run") == 2


def test_trains_and_scores_from_csv_file(run, tmp_path, capsys):
    (tmp_path / "counts.csv").write_text("ds,y\n2025-01-01,4\n2025-01-02,4\n")
    run(f"train-files {tmp_path / 'counts.csv'}")
    assert "|2025-01-03|4.0 " in capsys.readouterr().out
    run("score-files 2026-01-25")
    assert "|2026-01-25|4.0 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "backfill vehicles 2025-05-01 2025-05-02",
        "backfill person 2025-13-01 2025-05-02",
    ],
)
def test_exits_on_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
