WITH r AS (
    SELECT request_id, any_value(foo) AS foo, any_value(extra) AS extra
    FROM requests WHERE model_id = 202 GROUP BY request_id
),
t AS (
    SELECT *,
        CASE WHEN extra IS NOT NULL AND json_valid(extra) THEN
            CASE WHEN json_type(extra) = 'OBJECT' THEN coalesce(json_type(extra, '$.priority'), 'ABSENT') ELSE 'ABSENT' END
        ELSE 'ABSENT' END AS ptype
    FROM r
),
v AS (
    SELECT *,
        CASE WHEN ptype IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(extra, '$.priority') AS INTEGER)
             WHEN ptype = 'VARCHAR' AND regexp_full_match(json_extract_string(extra, '$.priority'), ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(json_extract_string(extra, '$.priority')) AS INTEGER) END AS p
    FROM t
)
SELECT request_id, foo,
       CASE WHEN ptype NOT IN ('ABSENT', 'NULL') AND p IS NOT NULL THEN p END AS priority,
       CASE WHEN ptype IN ('ABSENT', 'NULL') THEN 'missing:priority'
            WHEN p IS NULL THEN 'bad_cast:priority' END AS error
FROM v
