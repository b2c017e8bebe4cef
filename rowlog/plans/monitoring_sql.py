"""DuckDB SQL equivalents of the jobs in :mod:`rowlog.plans.monitoring`."""

_COUNTERS = """
    SELECT * FROM (VALUES
        ('+I', 'numberOfInsertRecords'),
        ('-U', 'numberOfUpdateBeforeRecords'),
        ('+U', 'numberOfUpdateAfterRecords'),
        ('-D', 'numberOfDeleteRecords')
    ) counters(row_kind, counter_name)
"""

_READINGS = f"""
    SELECT DISTINCT * FROM counter_samples JOIN ({_COUNTERS}) USING (counter_name)
    WHERE reading IS NOT NULL
"""

_COUNTER_DELTAS = f"""
    SELECT *, if(reading >= earlier, reading - earlier, reading) AS gain
    FROM (
        SELECT *, lag(reading) OVER (
            PARTITION BY run_id, writer_no, counter_name ORDER BY sampled_at
        ) AS earlier
        FROM ({_READINGS})
    )
"""

# Deduplicated log lines with their leading timestamp and, for INFO lines, the message body.
_LINES = r"""
    SELECT DISTINCT *,
           try_cast(
               regexp_extract(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
               AS TIMESTAMP
           ) AS logged_at,
           if(logged_at IS NOT NULL AND line[24:29] = ' INFO ', line[30:], NULL) AS body
    FROM worker_logs
"""

_DECLARED_OPTIONS = r"""
    SELECT run_id,
           max(if(opt_key = 'records-per-second' AND regexp_full_match(opt_value, '\+?\d+'),
                  nullif(try_cast(opt_value AS INT), 0), NULL))::BIGINT AS declared_cap,
           bool_or(opt_key = 'mute-output' AND lower(opt_value) = 'true') IS TRUE AS declared_muted
    FROM sink_runs LEFT JOIN sink_options USING (sink_id) GROUP BY run_id
"""

SINK_OPTIONS_VALIDATE = r"""
    WITH judged AS (
        SELECT *, CASE opt_key
            WHEN 'connector' THEN opt_value = 'logger'
            WHEN 'print-identifier' THEN true
            WHEN 'all-changelog-mode' THEN lower(opt_value) IN ('true', 'false')
            WHEN 'mute-output' THEN lower(opt_value) IN ('true', 'false')
            WHEN 'records-per-second' THEN
                regexp_full_match(opt_value, '[+-]?\d+') AND try_cast(opt_value AS INT) IS NOT NULL
            ELSE false END AS is_good
        FROM sink_options
        UNION ALL
        SELECT sink_id, 'connector', NULL, false FROM sink_options
        GROUP BY sink_id HAVING NOT bool_or(opt_key = 'connector')
    ),
    resolved AS (
        SELECT sink_id,
               coalesce(max(opt_value) FILTER (opt_key = 'print-identifier'), '')
                   AS print_identifier,
               bool_or(opt_key = 'all-changelog-mode' AND lower(opt_value) = 'true')
                   AS all_changelog_mode,
               coalesce(try_cast(max(opt_value) FILTER (opt_key = 'records-per-second') AS INT), -1)
                   AS records_per_second,
               bool_or(opt_key = 'mute-output' AND lower(opt_value) = 'true') AS mute_output,
               records_per_second > 0 AS rate_limited
        FROM judged GROUP BY sink_id HAVING bool_and(is_good)
    )
    SELECT * FROM (
        SELECT sink_id, bool_and(is_good) AS is_valid,
               string_agg(opt_key, ',' ORDER BY opt_key) FILTER (NOT is_good) AS bad_keys
        FROM judged GROUP BY sink_id
    ) LEFT JOIN resolved USING (sink_id)
"""

STARTUP_NOTICE_AUDIT = rf"""
    WITH announced AS (
        SELECT run_id,
               max(try_cast(regexp_extract(body, '^rate cap (\d{{1,10}})/s$', 1) AS BIGINT)) AS cap,
               bool_or(body = 'output muted') AS muted
        FROM ({_LINES}) GROUP BY run_id
    )
    SELECT run_id, declared_cap, cap AS announced_cap, declared_muted,
           muted IS TRUE AS announced_muted,
           declared_cap IS NOT DISTINCT FROM cap AND declared_muted = announced_muted AS agrees
    FROM ({_DECLARED_OPTIONS}) LEFT JOIN announced USING (run_id)
"""

RATE_CAP_COMPLIANCE = f"""
    WITH spans AS (
        SELECT run_id, writer_no, count(*) OVER (
            PARTITION BY run_id, writer_no ORDER BY epoch_ms(logged_at)
            RANGE BETWEEN CURRENT ROW AND 999 FOLLOWING
        ) AS in_span
        FROM ({_LINES}) WHERE contains(body, '-toString: ')
    )
    SELECT run_id, writer_no, count(*) AS row_lines, max(in_span) AS peak_per_second, declared_cap,
           (peak_per_second > declared_cap) IS TRUE AS over_cap
    FROM spans LEFT JOIN ({_DECLARED_OPTIONS}) USING (run_id) GROUP BY run_id, writer_no, declared_cap
"""

_RECORDS = f"""
    WITH owned AS (
        SELECT *, max(if(logged_at IS NOT NULL, line_no, NULL)) OVER (
            PARTITION BY run_id, writer_no ORDER BY line_no
        ) AS opened_at
        FROM ({_LINES}) WHERE line IS NOT NULL
    ),
    joined AS (
        SELECT run_id, writer_no, opened_at, max(logged_at) AS logged_at,
               string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM owned WHERE opened_at IS NOT NULL GROUP BY run_id, writer_no, opened_at
    )
    SELECT run_id, writer_no, opened_at AS line_no, logged_at,
           nullif(regexp_extract(text[24:], '^ (DEBUG|INFO|WARN|ERROR) ', 1), '') AS level,
           substr(text, 26 + length(level)) AS message,
           if(level = 'INFO', nullif(instr(message, '-toString: '), 0), NULL) AS marker_at,
           substr(message, marker_at + 11) AS row_text
    FROM joined
"""

LOG_RECORDS_ARCHIVE = f"""
    SELECT run_id, writer_no, line_no, logged_at, level, message,
           left(message, marker_at - 1) AS print_identifier,
           if(row_text[:3] IN ('+I[', '-U[', '+U[', '-D['), row_text[:2], NULL) AS row_kind
    FROM ({_RECORDS})
"""

WRITER_FAILURES = rf"""
    WITH marked AS (
        SELECT *, level = 'INFO' AND regexp_matches(message, '^writer \d+ is open(\n|$)') AS opens
        FROM ({_RECORDS})
    )
    SELECT run_id, writer_no, line_no, logged_at AS failed_at, message AS error_message,
           (arg_max({{'row': if(marker_at > 0, message, NULL)}}, line_no)
               FILTER (opens OR marker_at > 0) OVER (writer ORDER BY line_no)).row
               AS last_row_message,
           epoch_ms(arg_min(logged_at, line_no) FILTER (opens) OVER (writer ORDER BY line_no DESC))
               - epoch_ms(logged_at) AS down_ms
    FROM marked WINDOW writer AS (PARTITION BY run_id, writer_no) QUALIFY level = 'ERROR'
"""

LOG_TABLE_REBUILD = rf"""
    WITH parsed AS (
        SELECT run_id, writer_no, line_no, regexp_extract(
            row_text,
            '(?s)^(\+I|\+U|-D)\[(-?\d{{1,18}}), (.*), (-?\d{{1,18}}|null)\]$',
            ['kind', 'id', 'name', 'qty']
        ) AS found
        FROM ({_RECORDS})
    )
    SELECT run_id, writer_no, try_cast(found.id AS BIGINT) AS id,
           nullif(found.name, 'null') AS name, try_cast(found.qty AS BIGINT) AS qty, line_no
    FROM parsed WHERE found.kind <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, writer_no, id ORDER BY line_no DESC) = 1
        AND found.kind <> '-D'
"""

LOG_REPLAY_DUPLICATES = rf"""
    WITH placed AS (
        SELECT *, regexp_full_match(body, 'writer \d+ is open') AS is_opening,
               contains(body, '-toString: ') AS is_row,
               max(if(is_opening, line_no, NULL)) OVER (
                   PARTITION BY run_id, writer_no ORDER BY line_no
               ) AS last_opening,
               min(line_no) OVER (PARTITION BY run_id, writer_no, body) AS first_seen
        FROM ({_LINES})
    )
    SELECT run_id, writer_no, count(*) FILTER (is_opening) AS openings,
           count(*) FILTER (is_row) AS row_lines,
           count(*) FILTER (is_row AND first_seen < last_opening) AS replayed_lines
    FROM placed GROUP BY run_id, writer_no
"""

LOG_VOLUME_STREAM = f"""
    SELECT split_part(body, '-toString: ', 1) AS print_identifier,
           date_trunc('hour', logged_at) AS hour_start, count(*) AS row_lines,
           sum(strlen(line))::BIGINT AS line_bytes, max(strlen(line)) AS longest_bytes
    FROM ({_LINES}) WHERE contains(body, '-toString: ') GROUP BY print_identifier, hour_start
"""

COUNTER_THROUGHPUT = f"""
    SELECT sink_id, date_trunc('hour', sampled_at) AS hour_start,
           sum(if(row_kind = '+I', gain, 0))::BIGINT AS numberOfInsertRecords,
           sum(if(row_kind = '-U', gain, 0))::BIGINT AS numberOfUpdateBeforeRecords,
           sum(if(row_kind = '+U', gain, 0))::BIGINT AS numberOfUpdateAfterRecords,
           sum(if(row_kind = '-D', gain, 0))::BIGINT AS numberOfDeleteRecords
    FROM ({_COUNTER_DELTAS}) LEFT JOIN sink_runs USING (run_id) GROUP BY sink_id, hour_start
"""

COUNTER_LOG_RECONCILE = f"""
    WITH lines AS ({_LINES}),
    slots AS (
        SELECT *, unnest(['+I', '-U', '+U', '-D']) AS row_kind
        FROM (
            SELECT run_id, writer_no FROM counter_samples UNION SELECT run_id, writer_no FROM lines
        )
    ),
    gained AS (SELECT run_id, writer_no, row_kind, sum(gain) AS gains FROM ({_COUNTER_DELTAS}) GROUP BY ALL),
    found AS (
        SELECT run_id, writer_no, start[:2] AS row_kind, count(*) AS messages
        FROM (SELECT *, substr(body, instr(body, '-toString: ') + 11, 3) AS start FROM lines)
        WHERE contains(body, '-toString: ') AND start[3] = '[' GROUP BY ALL
    ),
    notices AS (
        SELECT DISTINCT run_id, writer_no, true AS muted FROM lines WHERE body = 'output muted'
    )
    SELECT run_id, writer_no, row_kind, coalesce(gains, 0)::BIGINT AS counted,
           coalesce(messages, 0) AS logged,
           CASE WHEN counted = logged THEN 'equal' WHEN logged = 0 AND muted THEN 'muted'
                WHEN logged < counted THEN 'log_short' ELSE 'log_over' END AS verdict
    FROM slots
    LEFT JOIN gained USING (run_id, writer_no, row_kind)
    LEFT JOIN found USING (run_id, writer_no, row_kind)
    LEFT JOIN notices USING (run_id, writer_no)
"""

WRITER_SKEW = f"""
    WITH loads AS (SELECT run_id, writer_no, sum(gain) AS taken FROM ({_COUNTER_DELTAS}) GROUP BY ALL)
    SELECT run_id, coalesce(sum(taken), 0)::BIGINT AS total_rows,
           count(*) FILTER (taken > 0) AS active_writers,
           if(total_rows > 0, first(writer_no ORDER BY taken DESC, writer_no), NULL)
               AS busiest_writer,
           if(total_rows > 0, max(taken) * parallelism / total_rows, NULL) AS skew
    FROM sink_runs LEFT JOIN loads USING (run_id) GROUP BY run_id, parallelism
"""

WRITER_STALLS = f"""
    WITH complete AS (
        SELECT run_id, writer_no, sampled_at, list(reading ORDER BY counter_name) AS readings
        FROM ({_READINGS}) GROUP BY ALL HAVING count(*) = 4
    ),
    numbered AS (
        SELECT *, max(sampled_at) OVER (PARTITION BY run_id, writer_no) AS last_sampled_at,
               row_number() OVER (PARTITION BY run_id, writer_no ORDER BY sampled_at)
               - row_number() OVER (PARTITION BY run_id, writer_no, readings ORDER BY sampled_at)
               AS others_before
        FROM complete
    )
    SELECT run_id, writer_no, min(sampled_at) AS stalled_from, max(sampled_at) AS stalled_to,
           count(*) AS samples, stalled_to < max(last_sampled_at) AS recovered
    FROM numbered GROUP BY run_id, writer_no, readings, others_before
    HAVING stalled_to >= stalled_from + INTERVAL 300 SECONDS
"""

RUN_RESTART_LINEAGE = f"""
    WITH RECURSIVE runs AS (
        SELECT run_id, resumed_from, coalesce(sum(gain), 0)::BIGINT AS run_rows
        FROM sink_runs LEFT JOIN ({_COUNTER_DELTAS}) USING (run_id) GROUP BY ALL
    ),
    paths AS (
        SELECT run_id, run_id AS ancestor, resumed_from, run_rows FROM runs
        UNION
        SELECT paths.run_id, runs.run_id, runs.resumed_from, runs.run_rows
        FROM paths JOIN runs ON runs.run_id = paths.resumed_from
    ),
    ended AS (
        SELECT paths.run_id, max(ancestor) FILTER (parents.run_id IS NULL) AS first_run_id,
               (count(*) - 1)::INT AS restarts, sum(paths.run_rows)::BIGINT AS lifetime_rows
        FROM paths LEFT JOIN runs parents ON parents.run_id = paths.resumed_from
        GROUP BY paths.run_id HAVING first_run_id IS NOT NULL
    )
    SELECT run_id, run_rows, first_run_id, restarts, lifetime_rows
    FROM runs LEFT JOIN ended USING (run_id)
"""
