SELECT column_name, count(number) AS value_count, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50,
       quantile_cont(number, 0.75) AS q75, max(number) AS max_value
FROM {{subscriber_numbers}}
GROUP BY column_name
