SELECT count(offer_exposed_90d) AS valid_subscribers, count(*) FILTER (offer_exposed_90d) AS exposed,
       valid_subscribers - exposed AS not_exposed, coalesce(avg(offer_exposed_90d::INTEGER), 0) AS exposure_rate,
       count(*) FILTER (offer_exposed_90d AND offer_redeemed_90d) AS redeemed,
       count(*) FILTER (offer_exposed_90d AND NOT offer_redeemed_90d) AS not_redeemed,
       coalesce(avg(offer_redeemed_90d::INTEGER) FILTER (offer_exposed_90d), 0) AS redemption_rate,
       count(*) FILTER (offer_redeemed_90d AND NOT offer_exposed_90d) AS redeemed_without_exposure,
       exposed >= 100 AND redeemed >= 30 AND not_redeemed >= 30 AS response_model_feasible,
       (SELECT bool_or(regexp_matches(column_name, '(?i)random|control|experiment|ab_test|a_b|holdout'))
               AND bool_or(regexp_matches(column_name,
                                          '(?i)(offer|exposure|assigned|assignment|redeem|redemption|treatment)_date'))
        FROM {{stored_columns}}
        WHERE table_name = 'subscribers') AS causal_uplift_ready
FROM subscribers
