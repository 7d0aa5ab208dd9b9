SELECT offer_code, row_number() OVER (ORDER BY expected_uplift_pct DESC, offer_code)::INTEGER AS uplift_rank,
       nullif(trim(offer_name, {{white_space}}), '') AS offer_name,
       nullif(trim(target_segment, {{white_space}}), '') AS target_segment, discount_pct, cost_per_sub_inr,
       nullif(trim(approval_status, {{white_space}}), '') AS approval_status, expected_uplift_pct
FROM offer_catalogue
