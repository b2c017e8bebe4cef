"""Jobs that monitor sinks using their declared options, runs, log files and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from rowlog.operators import counter_samples, declarations, log_activity, log_records
from rowlog.sources.replay import InPlaceReplay, Replay
from rowlog.sources.tables import read_table, stream_table
from rowlog.storage import resolve_output_folder, create_scratch_folder
from rowlog.streaming.aggregates import deduplicate_stream
from rowlog.streaming.tables import MergedTable, read_merged_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def sink_options_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sink's invalid option keys or, if all are valid, its options with defaults.

    Run before a deployment to catch declarations that the sink would reject.
    """
    return declarations.validate_options(read_table(spark, data_dir, "sink_options"))


def startup_notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's startup notices against its sink's declared rate cap and mute setting.

    A mismatch means the run started with options other than those currently declared, or the start
    of its log is missing.
    """
    lines, runs, options = _read_tables(
        spark, data_dir, "worker_logs", "sink_runs", "sink_options"
    )
    return declarations.audit_notices(lines, runs, options)


def rate_cap_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each writer's peak logged rows per second with its sink's declared rate cap.

    Uses a sliding 1000 ms window, so bursts that cross a second boundary are also detected.
    """
    lines, runs, options = _read_tables(
        spark, data_dir, "worker_logs", "sink_runs", "sink_options"
    )
    return declarations.check_rate_caps(lines, runs, options)


def log_records_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write assembled log records to an archive partitioned by day and return the archive.

    Rerunning with the same ``output_dir`` only adds new records and completes truncated ones.
    Lines that belong to no record are written to ``output_dir/quarantine``.
    """
    archive_dir = output_dir or create_scratch_folder(spark, "archive")
    lines = read_table(spark, data_dir, "worker_logs")
    archive = log_records.archive_records(
        lines, f"{archive_dir}/records", f"{archive_dir}/quarantine"
    )
    return archive.drop("day")


def log_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the last known state of the logged tables from each writer's log text.

    Use as a last resort when the source is lost and only the log remains.
    """
    records = log_records.assemble_records(read_table(spark, data_dir, "worker_logs"))
    return log_records.rebuild_table(records, "id", "name", "qty")


def log_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate row messages each writer logged after a restart.

    Duplicates are expected with at-least-once delivery, and log consumers must handle them.
    """
    return log_activity.count_replays(read_table(spark, data_dir, "worker_logs"))


def writer_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged writer failure with its stack trace, preceding row and downtime.

    Check the preceding row first when a bad value repeatedly crashes a writer.
    """
    records = log_records.assemble_records(read_table(spark, data_dir, "worker_logs"))
    return log_records.find_failures(records)


def log_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    in_place_bytes: int = 0,
) -> DataFrame:
    """Stream the log files into a table of hourly volume per identifier and return the table.

    Lines are deduplicated across micro-batches, however late the duplicates arrive. The input is
    split round-robin into ``batches`` micro-batches or, if ``in_place_bytes`` is set, read in place
    with that many bytes per micro-batch.
    """
    if in_place_bytes:
        source = InPlaceReplay(
            lines=stream_table(spark, data_dir, "worker_logs", in_place_bytes)
        )
    else:
        lines = read_table(spark, data_dir, "worker_logs")
        source = Replay(monotonically_increasing_id() % batches, lines=lines)
    unique_lines = deduplicate_stream(
        log_activity.compute_line_volumes(source.stream("lines"))
    )
    table_dir = resolve_output_folder(spark, output_dir)
    add_volumes = log_activity.add_volumes
    volumes = MergedTable(
        add_volumes(unique_lines), table_dir, log_activity.VOLUME_KEY, add_volumes
    )
    source.run(
        unique_lines,
        lambda batch, batch_id: volumes.merge(add_volumes(batch), batch_id),
    )
    return read_merged_table(spark, table_dir)


def counter_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly input row counts per sink and change kind.

    Counters are cumulative and can reset to zero, so readings are converted to deltas before
    summing.
    """
    samples, runs = _read_tables(spark, data_dir, "counter_samples", "sink_runs")
    return counter_samples.compute_hourly_throughput(samples, runs)


def counter_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each writer's counters with its log to detect missing lines and muted writers.

    Returns four rows per writer, one per change kind, each with a ``verdict``.
    """
    samples, lines = _read_tables(spark, data_dir, "counter_samples", "worker_logs")
    return counter_samples.reconcile_with_log(samples, lines)


def writer_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across the writers of each run.

    A ``skew`` of 1 means an even distribution. A value near the run's parallelism means one writer
    handled almost all rows, so adding writers would not help.
    """
    samples, runs = _read_tables(spark, data_dir, "counter_samples", "sink_runs")
    return counter_samples.measure_skew(samples, runs)


def writer_stalls(
    spark: SparkSession, data_dir: str, least_seconds: int = 300
) -> DataFrame:
    """Find periods in which a running writer processed no rows.

    ``recovered`` is false if the stall lasted until the writer's final sample.
    """
    samples = read_table(spark, data_dir, "counter_samples")
    return counter_samples.find_stalls(samples, least_seconds)


def run_restart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's root ancestor, restart count and cumulative row count across restarts.

    Counters reset on every run, so only ``lifetime_rows`` gives the total number of rows a job has
    written.
    """
    samples, runs = _read_tables(spark, data_dir, "counter_samples", "sink_runs")
    return counter_samples.compute_restart_lineage(samples, runs)
