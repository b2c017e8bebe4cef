"""Fan out one DataFrame to multiple sinks, each with its own options, counters and log."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from rowlog.functions.columns import deduplicate_names
from rowlog.functions.kinds import get_row_kind
from rowlog.functions.render import row_message
from rowlog.options import SinkOptions
from rowlog.sink import planned
from rowlog.sink.records import PARQUET_OPTIONS, WriteReport
from rowlog.sink.write import write_log
from rowlog.storage import FileSystem


@dataclass(frozen=True)
class Route:
    """A fan-out target: the sink's options and an optional row filter (all rows by default)."""

    options: SinkOptions = SinkOptions()
    where: Column | None = None

    def takes(self, df: DataFrame) -> Column:
        mode_filter = planned.matches_changelog_mode(df.schema, self.options)
        return mode_filter if self.where is None else mode_filter & self.where


def write_fanout(
    df: DataFrame, routes: Mapping[str, Route], base_dir: str
) -> dict[str, WriteReport]:
    """Write ``df`` to multiple sinks in a single pass and return the counters by sink name.

    Each sink logs to :func:`fanout_log_dir`. A rate-limited sink is written in a separate pass so
    that it does not throttle the others.
    """
    for name, route in routes.items():
        if not name.isidentifier() or route.options.log_dir is not None:
            raise ValueError(
                f"sink {name!r} needs a plain name and no log_dir of its own"
            )
    fs = FileSystem(df.sparkSession, base_dir)
    for name in routes:
        fs.make_folder(fanout_log_dir(base_dir, name))

    renamed_df = df.toDF(*deduplicate_names(df.columns))
    unthrottled_routes = {
        name: route for name, route in routes.items() if not route.options.rate_limited
    }
    reports = (
        _write_single_pass(renamed_df, unthrottled_routes, base_dir)
        if unthrottled_routes
        else {}
    )
    for name, route in routes.items():
        if name not in unthrottled_routes:
            options = replace(route.options, log_dir=fanout_log_dir(base_dir, name))
            reports[name] = write_log(
                renamed_df.filter(route.takes(renamed_df)), options
            )
    return reports


def fanout_log_dir(base_dir: str, sink_name: str) -> str:
    """Return the log directory for one sink of a fan-out."""
    return f"{base_dir}/sink={sink_name}"


def _write_single_pass(
    df: DataFrame, routes: Mapping[str, Route], base_dir: str
) -> dict[str, WriteReport]:
    schema, observation = df.schema, Observation()
    partition_values = {"run_id": uuid.uuid4().hex, "batch_id": 0}
    report_cols = []
    message_cols = []
    muted_sinks = []
    for name, route in routes.items():
        matches_route = route.takes(df)
        report_cols.append(
            struct(
                *planned.build_counter_aggregates(
                    get_row_kind(schema.names), when(matches_route, 1)
                )
            )
        )
        is_logged = matches_route & lit(not route.options.mute_output)
        message_cols.append(
            when(is_logged, row_message(schema, route.options.print_identifier))
        )
        if route.options.mute_output:
            muted_sinks.append({"sink": name, **partition_values})
    digest_cols = (
        [planned.build_digest_aggregate(schema).alias("digest")] if muted_sinks else []
    )

    writer_no = spark_partition_id().alias("writer_no")
    tag = planned.get_tag_column(schema).alias("tag")
    records_df = planned.to_log_records(
        df.observe(observation, array(*report_cols).alias("reports"), *digest_cols)
        .select(writer_no, tag, array(*message_cols).alias("messages"))
        .select("writer_no", "tag", posexplode("messages").alias("sink", "message"))
        .filter(isnotnull("message"))
        .withColumn("sink", lit(list(routes))[col("sink")])
        .withColumns({name: lit(value) for name, value in partition_values.items()})
    )
    if muted_sinks:
        records_df = planned.with_mute_notices(records_df, muted_sinks)
    records_df.write.mode("append").options(**PARQUET_OPTIONS).partitionBy(
        "sink", *partition_values
    ).parquet(base_dir)
    return dict(zip(routes, map(WriteReport.from_dict, observation.get["reports"])))
