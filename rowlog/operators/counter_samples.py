"""Writer metrics derived from counter samples.

A sample is the ``reading`` of one ``run_id``, ``writer_no`` and ``counter_name`` at ``sampled_at``.
Rows that match on those four columns are duplicates. Counters reset to zero when a writer starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    every,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from rowlog.functions.clock import (
    MICROS_PER_SECOND,
    hour_start,
    micros_since,
    add_micros,
)
from rowlog.functions.kinds import COUNTER_NAMES, COUNTERS
from rowlog.operators.lineage import find_roots
from rowlog.operators.log_activity import extract_logged_kinds
from rowlog.operators.log_records import WRITER_KEY
from rowlog.operators.timeline import Timeline, previous_row, running_max


def compute_counter_deltas(samples: DataFrame) -> DataFrame:
    """Compute the delta (``gain``) between consecutive distinct readings of each sink counter.

    The first reading counts in full, as does a decreased reading, which indicates a writer restart.
    """
    readings = _select_valid_readings(samples)
    timeline = Timeline(readings, [*WRITER_KEY, "counter_name"], "at")
    with_previous = timeline.walk(readings, before=previous_row("reading"))
    delta = expr("if(reading >= before.reading, reading - before.reading, reading)")
    return with_previous.select(
        *WRITER_KEY,
        "counter_name",
        add_micros(col("at")).alias("sampled_at"),
        delta.alias("gain"),
    )


def _select_valid_readings(samples: DataFrame) -> DataFrame:
    is_valid = col("counter_name").isin(*COUNTER_NAMES) & isnotnull("reading")
    sampled_micros = micros_since(col("sampled_at")).alias("at")
    return samples.filter(is_valid).select(
        *WRITER_KEY, "counter_name", sampled_micros, "reading"
    )


def _sum_counter_deltas(counter_name: str) -> Column:
    return F.sum(when(col("counter_name") == counter_name, col("gain")).otherwise(0))


def compute_hourly_throughput(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum each counter's deltas by ``sink_id`` and ``hour_start``. Unknown runs get a null sink."""
    return (
        compute_counter_deltas(samples)
        .groupBy("run_id", hour_start(col("sampled_at")).alias("hour_start"))
        .agg(*[_sum_counter_deltas(name).alias(name) for name in COUNTER_NAMES])
        .join(runs.select("run_id", "sink_id"), "run_id", "left")
        .groupBy("sink_id", "hour_start")
        .agg(*[F.sum(name).alias(name) for name in COUNTER_NAMES])
    )


def measure_skew(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's ``skew`` as the ratio of maximum to mean rows per writer."""
    load_stats = (
        compute_counter_deltas(samples)
        .groupBy(*WRITER_KEY)
        .agg(F.sum("gain").alias("load"))
        .groupBy("run_id")
        .agg(
            F.sum("load").alias("total_rows"),
            count_if(col("load") > 0).alias("active_writers"),
            min_by("writer_no", struct(-col("load"), "writer_no")).alias(
                "busiest_writer"
            ),
            F.max("load").cast("double").alias("top_load"),
        )
    )
    return runs.join(load_stats, "run_id", "left").selectExpr(
        "run_id",
        "zeroifnull(total_rows) AS total_rows",
        "zeroifnull(active_writers) AS active_writers",
        "if(total_rows > 0, busiest_writer, NULL) AS busiest_writer",
        "if(total_rows > 0, top_load * parallelism / total_rows, NULL) AS skew",
    )


def find_stalls(samples: DataFrame, least_seconds: int) -> DataFrame:
    """Find intervals of at least ``least_seconds`` in which none of a writer's counters changed.

    Only samples with all four readings are used. ``recovered`` is true if a later one exists.
    """
    counter_aggs = [
        F.max(when(col("counter_name") == name, col("reading"))).alias(name)
        for name in COUNTER_NAMES
    ]
    # Scan in descending time order to reach each interval's end first, where recovery is detected.
    readings = _select_valid_readings(samples).withColumn("age", -col("at"))
    timeline = Timeline(readings, WRITER_KEY, "age")
    pivoted = readings.groupBy(*WRITER_KEY, "age").agg(*counter_aggs)
    pivoted = timeline.keep(pivoted.dropna(subset=COUNTER_NAMES))
    with_next = timeline.keep(
        timeline.walk(pivoted, later=previous_row(*COUNTER_NAMES))
    )
    is_interval_end = ~col("later").eqNullSafe(struct(*COUNTER_NAMES))
    return (
        timeline.walk(with_next, stretch=running_max(when(is_interval_end, col("age"))))
        .groupBy(*WRITER_KEY, "stretch")
        .agg(
            add_micros(-F.max("age")).alias("stalled_from"),
            add_micros(-F.min("age")).alias("stalled_to"),
            count("*").alias("samples"),
            every(isnotnull("later")).alias("recovered"),
            (F.max("age") - F.min("age")).alias("micros"),
        )
        .filter(col("micros") >= least_seconds * MICROS_PER_SECOND)
        .drop("stretch", "micros")
    )


def reconcile_with_log(samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the ``counted`` and ``logged`` row totals for each writer and ``row_kind``.

    The ``verdict`` is ``equal``, ``muted`` (a mute notice and no logged rows), ``log_short``
    (log lines were lost) or ``log_over`` (rows were logged after the last reading).
    """
    # Include every writer, even those with only unrelated metrics or null readings.
    writer_activity = (
        compute_counter_deltas(samples)
        .unionByName(samples.select(*WRITER_KEY), allowMissingColumns=True)
        .unionByName(extract_logged_kinds(lines), allowMissingColumns=True)
    )
    kind_counts = [
        struct(
            lit(kind).alias("row_kind"),
            _sum_counter_deltas(counter_name).alias("counted"),
            count_if(col("row_kind") == kind).alias("logged"),
        )
        for kind, counter_name in COUNTERS.items()
    ]
    verdict_sql = """
        CASE WHEN logged = counted THEN 'equal'
             WHEN logged = 0 AND muted THEN 'muted'
             WHEN logged < counted THEN 'log_short'
             ELSE 'log_over' END
    """
    return (
        writer_activity.groupBy(*WRITER_KEY)
        .agg(array(*kind_counts).alias("kinds"), bool_or("muted").alias("muted"))
        .select(*WRITER_KEY, inline("kinds"), "muted")
        .withColumn("verdict", expr(verdict_sql))
        .drop("muted")
    )


def compute_restart_lineage(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's row count and cumulative ``lifetime_rows`` along its restart chain."""
    run_totals = (
        compute_counter_deltas(samples)
        .groupBy("run_id")
        .agg(F.sum("gain").alias("run_rows"))
    )
    runs_with_totals = runs.join(run_totals, "run_id", "left").fillna({"run_rows": 0})
    return find_roots(runs_with_totals, "run_id", "resumed_from", "run_rows").select(
        "run_id",
        "run_rows",
        col("root").alias("first_run_id"),
        col("steps").cast("int").alias("restarts"),
        col("path_weight").alias("lifetime_rows"),
    )
