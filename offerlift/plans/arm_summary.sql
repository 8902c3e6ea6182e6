-- after: campaign_panel
SELECT W, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(y_response) AS BIGINT) AS n_with_target,
       avg(y_response) AS mean_response, avg(spend_h7) AS mean_spend_h7
FROM panel GROUP BY W
