-- after: campaign_panel
SELECT CASE WHEN wave IN (0, 7, 14) THEN 'train' ELSE 'test' END AS split, W,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(control_clean) AS BIGINT) AS n_clean_control
FROM panel GROUP BY 1, 2
