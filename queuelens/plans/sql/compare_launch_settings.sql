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
),
v AS (SELECT r.run_id, parallelism, num_partitions, trigger_ms FROM r JOIN runs USING (run_id) WHERE reason IS NULL),
f AS (
    SELECT request_id, run_id, replied_at FROM replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result IS NULL, result, run_id) = 1
),
a AS (
    SELECT run_id, epoch_us(f.replied_at) - epoch_us(d.dequeued_at) AS us,
        row_number() OVER (PARTITION BY run_id ORDER BY replied_at, request_id) AS nth
    FROM f JOIN (SELECT DISTINCT request_id, dequeued_at FROM requests WHERE dequeued_at IS NOT NULL) d USING (request_id)
)
SELECT parallelism, num_partitions, trigger_ms, count(DISTINCT v.run_id) AS runs, count(us) AS answers,
    avg(us) FILTER (nth <= 50) AS warmup_us, avg(us) FILTER (nth > 50) AS steady_us,
    quantile_disc(us, 0.99) FILTER (nth > 50) AS p99_us
FROM v LEFT JOIN a USING (run_id) GROUP BY parallelism, num_partitions, trigger_ms
