-- after: campaign_panel
, described AS (
    SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM prof2
    UNION ALL SELECT 'credit_card_limit', CAST(credit_card_limit AS DOUBLE) FROM prof2
    UNION ALL SELECT 'account_age_days', CAST(account_age_days AS DOUBLE) FROM prof2
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM described
GROUP BY 1
