SELECT *, strftime(date, '%Y-%m-01') AS month FROM @resume_upserts
