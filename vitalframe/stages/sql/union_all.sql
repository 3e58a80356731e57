SELECT * FROM @join_anti UNION ALL SELECT * FROM @stamp_ingested_at
