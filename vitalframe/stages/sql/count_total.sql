SELECT 'steps' AS feed, count(*) AS table_rows FROM @union_all
UNION ALL SELECT 'heart', count(*) FROM @resume_upserts
UNION ALL SELECT 'sleep', count(*) FROM @upsert_by_date
UNION ALL SELECT 'weight', count(*) FROM @upsert_by_instant
