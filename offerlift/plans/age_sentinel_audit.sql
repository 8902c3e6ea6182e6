SELECT n_rows, n_sentinel,
       n_sentinel / n_rows AS sentinel_share,
       CASE WHEN n_sentinel > 0 THEN g / n_sentinel END AS gender_null_rate,
       CASE WHEN n_sentinel > 0 THEN l / n_sentinel END AS limit_null_rate,
       CASE WHEN o > 0 THEN o_null / o END AS other_null_rate
FROM (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE age = 118) AS n_sentinel,
           count(*) FILTER (WHERE age = 118 AND gender IS NULL) AS g,
           count(*) FILTER (WHERE age = 118 AND credit_card_limit IS NULL) AS l,
           count(*) FILTER (WHERE age IS NULL OR age <> 118) AS o,
           count(*) FILTER (WHERE (age IS NULL OR age <> 118) AND (gender IS NULL OR credit_card_limit IS NULL)) AS o_null
    FROM profiles
)
