WITH o AS (
    SELECT run_id, unnest(options) AS opt, generate_subscripts(options, 1) AS pos FROM runs
),
k AS (SELECT run_id, pos, opt.key AS option_key, opt.value AS value FROM o WHERE opt.key IS NOT NULL)
SELECT run_id, option_key, arg_max(value, pos) AS option_value, CAST(count(*) AS INTEGER) AS occurrences
FROM k GROUP BY 1, 2
