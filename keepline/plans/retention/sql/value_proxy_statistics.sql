SELECT coalesce(monthly_value_source, 'All') AS monthly_value_source, count(*) AS customers,
       count(*) - count(proxy) AS missing_count, count(*) FILTER (proxy < 0) AS negative_count,
       count(*) FILTER (proxy = 0) AS zero_count, avg(proxy) AS mean_value, stddev_samp(proxy) AS std_value,
       min(proxy) AS min_value, quantile_cont(proxy, 0.25) AS q25, quantile_cont(proxy, 0.5) AS q50,
       quantile_cont(proxy, 0.75) AS q75, max(proxy) AS max_value
FROM (SELECT monthly_value_source, revenue_proxy_12m_inr AS proxy FROM {{revenue_proxies}})
GROUP BY ROLLUP (monthly_value_source)
