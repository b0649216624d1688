WITH t AS (
    SELECT *, regexp_replace(lower(trigger_interval), '^\s+|\s+$', '', 'g') AS tx FROM runs
),
p AS (
    SELECT *, regexp_matches(tx, '^([0-9]+) +(millisecond|second|minute|hour|day)s?$') AS ok,
           TRY_CAST(regexp_extract(tx, '^([0-9]+) +', 1) AS BIGINT) AS n,
           regexp_extract(tx, '(millisecond|second|minute|hour|day)s?$', 1) AS unit
    FROM t
),
q AS (
    SELECT *, CASE WHEN ok AND n > 0 THEN n * CASE unit WHEN 'millisecond' THEN 1 WHEN 'second' THEN 1000
        WHEN 'minute' THEN 60000 WHEN 'hour' THEN 3600000 WHEN 'day' THEN 86400000 END END AS trigger_ms
    FROM p
),
r AS (
    SELECT run_id, trigger_ms,
        CASE WHEN parallelism IS NOT NULL AND parallelism < 1 THEN 'bad_parallelism'
             WHEN num_partitions IS NOT NULL AND num_partitions < 1 THEN 'bad_num_partitions'
             WHEN trigger_ms IS NULL THEN 'bad_trigger' END AS reason
    FROM q
)
SELECT run_id, reason IS NULL AS valid, reason, trigger_ms FROM r
