SELECT user_id, metric, isodow(date)::INTEGER AS weekday, count(*)::INTEGER AS days,
       quantile_cont(value, 0.25) AS lower_quartile, quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.75) AS upper_quartile
FROM @daily_values
WHERE value IS NOT NULL
GROUP BY ALL
