"""Jobs that persist tables can be interrupted and rerun without losing or duplicating rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pluvion.operators.verification import get_actuals
from pluvion.plans import (
    features,
    features_sql,
    loading,
    loading_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from pluvion.sources.stored import StoredTable
from pluvion.sources.tables import TABLE_TYPES, read_reports, read_table, get_table_path
from pluvion.streaming import views
from pluvion.streaming.deliveries import run_available_now, for_each_batch, replay
from tests.support import assert_tables_equal, run_sql, side_by_side

_REJECTED_LINE_COUNT_SQL = (
    f"SELECT count(*) FROM ({loading_sql.PARSED_LINES}) WHERE status <> 'ok'"
)
_UNKNOWN_CHANGE_KIND_COUNT_SQL = """SELECT count(DISTINCT correction_id) FROM obs_corrections
    WHERE coalesce(change_kind, '') NOT IN ('upsert', 'delete')"""
_REJECTED_ENTRY_COUNT_SQL = f"SELECT count(DISTINCT entry_id) FROM run_log ANTI JOIN ({runs_sql.METRIC_ROWS}) USING (entry_id)"

# Batch job -> (SQL for the expected result, SQL for the expected row count of each quarantine table).
_BATCH_JOBS = {
    loading.ingest_weather_files: (
        loading_sql.PARSED_LINES,
        {"rejected_lines": _REJECTED_LINE_COUNT_SQL},
    ),
    loading.merge_corrections: (
        loading_sql.CORRECTED_STATION_DAYS,
        {"rejected_corrections": _UNKNOWN_CHANGE_KIND_COUNT_SQL},
    ),
    runs.record_run_metrics: (
        runs_sql.METRIC_ROWS,
        {"rejected_entries": _REJECTED_ENTRY_COUNT_SQL},
    ),
    features.refresh_lag_features: (features_sql.REFRESHED_LAG_FEATURES, {}),
    scoring.publish_forecasts: (scoring_sql.PUBLISHED_FORECASTS, {}),
}
_STREAMING_JOBS = {
    streams.stream_file_ingest: (views.LoadedFiles, streams_sql.FILE_QUALITY),
    streams.stream_corrections: (views.CorrectedDays, streams_sql.CORRECTED_DAYS),
    streams.stream_monthly_rain_rates: (
        views.MonthlyRainRates,
        streams_sql.MONTHLY_RAIN_RATES,
    ),
    streams.stream_recent_history: (views.RecentHistory, streams_sql.RECENT_HISTORY),
    streams.stream_forecast_verification: (
        views.DailyVerification,
        streams_sql.DAILY_VERIFICATION,
    ),
}
_STREAMED_TABLES = ("weather_obs", "weather_lines", "obs_corrections", "forecasts")


@pytest.fixture(scope="module")
def rerun(spark, awkward_dir, tmp_path_factory):
    """Run each batch job twice into one directory and yield a lookup of job -> (second result, directory)."""
    out_dirs = {job: str(tmp_path_factory.mktemp(job.__name__)) for job in _BATCH_JOBS}

    def run_twice(job):
        job(spark, awkward_dir, out_dir=out_dirs[job])
        return job(spark, awkward_dir, out_dir=out_dirs[job]), out_dirs[job]

    with side_by_side(run_twice, _BATCH_JOBS) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    """Fail each stream just before it commits its second micro-batch, then restart it.

    Yields a lookup of job -> (result, applied batch IDs).
    """
    out_dir = str(tmp_path_factory.mktemp("streams"))

    def fail_and_restart(job):
        view_cls = _STREAMING_JOBS[job][0]
        original_apply = view_cls.apply
        applied_batch_ids = []

        def fail_after_second_batch(self, batch_df, batch_id):
            original_apply(self, batch_df, batch_id)
            applied_batch_ids.append(batch_id)
            if len(applied_batch_ids) == 2:
                raise InterruptedError

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(view_cls, "apply", fail_after_second_batch)
            with pytest.raises(StreamingQueryException):
                job(spark, awkward_dir, n_batches=2, out_dir=out_dir)
            return (
                job(spark, awkward_dir, n_batches=2, out_dir=out_dir),
                applied_batch_ids,
            )

    with side_by_side(fail_and_restart, _STREAMING_JOBS) as get_result:
        yield get_result


@pytest.mark.parametrize("job", _BATCH_JOBS)
def test_batch_job_is_idempotent(spark, awkward_dir, rerun, job):
    (result_df, out_dir), (expected_sql, quarantine_queries) = (
        rerun(job),
        _BATCH_JOBS[job],
    )
    assert_tables_equal(result_df, run_sql(awkward_dir, expected_sql))
    for table, count_sql in quarantine_queries.items():
        assert (
            spark.read.parquet(f"{out_dir}/{table}").count()
            == run_sql(awkward_dir, count_sql)[0][0].as_py()
            > 0
        )


@pytest.mark.parametrize("job", _STREAMING_JOBS)
def test_replaying_uncommitted_batch_is_idempotent(awkward_dir, resumed, job):
    result_df, applied_batch_ids = resumed(job)
    assert_tables_equal(result_df, run_sql(awkward_dir, _STREAMING_JOBS[job][1]))
    assert applied_batch_ids == [0, 1, 1]


def test_streams_ingest_files_added_between_runs(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "growing"
    expected_scores = []
    data_dir.mkdir()
    for name in set(TABLE_TYPES) - set(_STREAMED_TABLES):
        (data_dir / f"{name}.parquet").symlink_to(get_table_path(awkward_dir, name))

    def run_job(job):
        return job(
            spark, str(data_dir), n_batches=1, out_dir=str(tmp_path / "out")
        ).toArrow()

    for file_no in range(3):
        for name in _STREAMED_TABLES:
            _write_input_file(awkward_dir, name, data_dir, file_no, n_files=3)
        # A report is scored once, with the station rates of the run in which it arrives.
        new_ids_sql = (
            f"SELECT obs_id FROM '{data_dir}/weather_obs.parquet/{file_no}.parquet'"
        )
        expected_scores.append(
            run_sql(
                str(data_dir),
                f"FROM ({streams_sql.REPORT_SCORES}) WHERE obs_id IN ({new_ids_sql})",
            )
        )
        with side_by_side(
            run_job, [*_STREAMING_JOBS, streams.stream_rain_scoring]
        ) as get_result:
            for job, (_, expected_sql) in _STREAMING_JOBS.items():
                assert_tables_equal(
                    get_result(job), run_sql(str(data_dir), expected_sql)
                )
            assert_tables_equal(
                get_result(streams.stream_rain_scoring),
                pa.concat_tables(expected_scores),
            )


def test_micro_batches_respect_byte_limit(spark, awkward_dir, tmp_path):
    sizes = [
        _write_input_file(awkward_dir, "weather_obs", tmp_path, file_no, n_files=6)
        for file_no in range(6)
    ]
    stream_df = replay(
        spark,
        str(tmp_path),
        "weather_obs",
        f"{tmp_path}/out",
        1,
        batch_bytes=2 * max(sizes),
    )
    counts = []
    run_available_now(
        for_each_batch(
            stream_df,
            f"{tmp_path}/out/checkpoint",
            lambda df, _: counts.append(df.count()),
        )
    )
    assert len(counts) == 3 and sum(counts) == read_reports(spark, awkward_dir).count()


def test_late_batch_reads_and_rewrites_only_affected_partitions(
    spark, small_dir, tmp_path
):
    view = views.DailyVerification(spark, str(tmp_path))
    forecasts_df = read_table(spark, small_dir, "forecasts")
    events_df = forecasts_df.unionByName(
        get_actuals(read_reports(spark, small_dir)), allowMissingColumns=True
    )
    is_late = (
        "obs_id IS NOT NULL AND forecast_date BETWEEN '2017-02-01' AND '2017-02-14'"
    )
    view.apply(events_df.filter(f"NOT ({is_late})"), 0)
    # Corrupt the other years' files so that reading or overwriting any of them fails the test.
    original_contents = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if "part=2017" not in str(path)
    }
    for path in original_contents:
        path.write_bytes(b"spoiled")
    view.apply(events_df.filter(is_late), 1)
    assert {path.read_bytes() for path in original_contents} == {b"spoiled"}
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_tables_equal(view.read(), run_sql(small_dir, streams_sql.DAILY_VERIFICATION))


def test_replaying_uncommitted_batch_does_not_duplicate_scores(
    spark, awkward_dir, tmp_path
):
    streams.stream_rain_scoring(spark, awkward_dir, n_batches=2, out_dir=str(tmp_path))
    for commit_file in (tmp_path / "rain_scoring/checkpoint/commits").iterdir():
        if commit_file.name in ("1", ".1.crc"):
            commit_file.unlink()
    scores_df = streams.stream_rain_scoring(
        spark, awkward_dir, n_batches=2, out_dir=str(tmp_path)
    )
    assert (tmp_path / "rain_scoring/checkpoint/commits/1").exists()
    assert_tables_equal(scores_df, run_sql(awkward_dir, streams_sql.REPORT_SCORES))


def test_scoring_resumes_after_last_completed_step(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_merge = StoredTable.merge
    expected = run_sql(awkward_dir, scoring_sql.STATION_DAY_PREDICTIONS)

    def fail_on_second_merge(table, *args):
        if table.is_created:
            raise InterruptedError
        original_merge(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "merge", fail_on_second_merge)
        scoring.score_station_days(
            spark, awkward_dir, reports_per_step=100, out_dir=str(tmp_path)
        )
    completed_files = set((tmp_path / "station_predictions/rows/part=2015").iterdir())
    assert_tables_equal(
        scoring.score_station_days(spark, awkward_dir, out_dir=str(tmp_path)), expected
    )
    rescore_kwargs = {
        "first_date": "2017-03-01",
        "replace": True,
        "out_dir": str(tmp_path),
    }
    assert_tables_equal(
        scoring.score_station_days(spark, awkward_dir, **rescore_kwargs), expected
    )
    assert (
        set((tmp_path / "station_predictions/rows/part=2015").iterdir())
        == completed_files
    )


def _write_input_file(source_dir, name, data_dir, file_no, n_files) -> int:
    """Write one of ``n_files`` round-robin slices of a table as a Parquet file and return its size in bytes."""
    table = pq.read_table(get_table_path(source_dir, name))
    path = data_dir / f"{name}.parquet/{file_no}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table.take(list(range(file_no, len(table), n_files))), path)
    return path.stat().st_size
