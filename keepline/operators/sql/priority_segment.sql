-- The segment that follows from the including statement's risk_decile and customer_value_band.
CASE WHEN risk_decile = 1 THEN CASE customer_value_band
            WHEN 'High Value' THEN 'Priority 1 - High Risk / High Value'
            WHEN 'Upper-Mid Value' THEN 'Priority 2 - High Risk / Upper-Mid Value'
            ELSE 'Priority 3 - High Risk / Lower Value' END
     WHEN risk_decile IN (2, 3) AND customer_value_band = 'High Value' THEN 'Priority 4 - High Value Watchlist'
     ELSE 'Standard Monitoring' END
