WITH once AS (SELECT DISTINCT * FROM judged WHERE source = 'raw'),
stages(stage_no, stage, rows_left) AS (
    SELECT 0, 'raw', count(*) FROM raw_transactions
    UNION ALL SELECT 1, 'distinct', count(*) FROM once
    UNION ALL SELECT 2, 'required', count(*)
    FROM once WHERE reason IS DISTINCT FROM 'missing_required'
    UNION ALL SELECT 3, 'positive', count(*)
    FROM once WHERE coalesce(reason, 'bad_date') = 'bad_date'
    UNION ALL SELECT 4, 'dated', count(*) FROM clean
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed
FROM stages
