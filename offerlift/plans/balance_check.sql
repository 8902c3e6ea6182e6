-- after: campaign_panel
SELECT W, CAST(count(*) AS BIGINT) AS n, avg(spend_pre) AS mean_spend_pre, avg(n_tx_pre) AS mean_n_tx_pre,
       avg(age) AS mean_age, avg(incomplete_profile) AS incomplete_rate
FROM panel WHERE wave = 17 AND (W = 1 OR control_clean = 1) GROUP BY W
