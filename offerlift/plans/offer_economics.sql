SELECT offer_type, CAST(count(*) AS BIGINT) AS n_offers,
       avg(CASE WHEN discount_value <> 0 THEN min_value / discount_value END) AS mean_efficiency,
       avg(min_value) AS mean_min_value, avg(discount_value) AS mean_discount_value, avg(duration) AS mean_duration
FROM offer_catalog GROUP BY offer_type
