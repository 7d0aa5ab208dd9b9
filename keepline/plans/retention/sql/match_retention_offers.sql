WITH live AS (
  SELECT offer_code, expected_uplift_pct, cost_per_sub_inr, trim(arpu_band_inr, {{white_space}}) AS band,
         [trim(code, {{white_space}}) FOR code IN string_split(approved_circles, ',')] AS codes,
         regexp_replace(band, '\d+\.?\d*|\.\d+', '#', 'g') AS shape,
         regexp_extract_all(band, '\d+\.?\d*|\.\d+')::DOUBLE[] AS amounts
  FROM offer_catalogue
  WHERE trim(approval_status, {{white_space}}) = 'Active' AND DATE '2026-08-31' BETWEEN valid_from AND valid_to
), customers AS (
  SELECT DISTINCT subscriber_id, nullif(trim(circle_code, {{white_space}}), '') AS code, arpu_last_month_inr AS arpu
  FROM subscribers
)
SELECT subscriber_id, count(offer_code) OVER customer::INTEGER AS eligible_offers, offer_code AS recommended_offer,
       expected_uplift_pct, cost_per_sub_inr
FROM customers LEFT JOIN live ON (codes = ['ALL'] OR list_contains(codes, code))
     AND CASE shape WHEN 'Any' THEN true WHEN '<#' THEN arpu < amounts[1] WHEN '>#' THEN arpu > amounts[1]
                    WHEN '#-#' THEN arpu BETWEEN amounts[1] AND amounts[2] END
WINDOW customer AS (PARTITION BY subscriber_id)
QUALIFY row_number() OVER (customer ORDER BY expected_uplift_pct DESC, offer_code) = 1
