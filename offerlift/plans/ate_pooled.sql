-- after: campaign_panel
SELECT CAST(count(*) FILTER (WHERE W = 1) AS BIGINT) AS n_treated, CAST(count(*) FILTER (WHERE W = 0) AS BIGINT) AS n_control,
       avg(y_net_h7) FILTER (WHERE W = 1) AS mean_treated, avg(y_net_h7) FILTER (WHERE W = 0) AS mean_control,
       avg(y_net_h7) FILTER (WHERE W = 1) - avg(y_net_h7) FILTER (WHERE W = 0) AS ate
FROM pool
