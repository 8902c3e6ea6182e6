-- after: campaign_panel
SELECT gender, count(credit_card_limit) AS n, avg(credit_card_limit) AS mean,
       quantile_cont(credit_card_limit, 0.5) AS median, stddev_samp(credit_card_limit) AS std
FROM prof2
GROUP BY 1
