SELECT * EXCLUDE proxy, {{value_band}} AS customer_value_band
FROM (SELECT *, revenue_proxy_12m_inr AS proxy FROM {{revenue_proxies}})
