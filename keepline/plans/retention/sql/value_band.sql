-- The band of the including statement's column named proxy, by the quartiles of all subscribers.
SELECT CASE WHEN proxy IS NULL THEN 'Unknown' WHEN proxy <= edges[1] THEN 'Low Value'
            WHEN proxy <= edges[2] THEN 'Lower-Mid Value' WHEN proxy <= edges[3] THEN 'Upper-Mid Value'
            ELSE 'High Value' END
FROM (
  SELECT [sorted[floor(spot)::BIGINT]
            + (spot - floor(spot)) * (sorted[ceil(spot)::BIGINT] - sorted[floor(spot)::BIGINT])
          FOR spot IN [1 + quarter * (len(sorted) - 1) / 4 FOR quarter IN [1, 2, 3]]] AS edges
  FROM (SELECT list_sort(list(revenue_proxy_12m_inr)) AS sorted
        FROM {{revenue_proxies}}
        WHERE revenue_proxy_12m_inr IS NOT NULL)
)
