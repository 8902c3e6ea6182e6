-- after: campaign_panel
SELECT CAST(count(DISTINCT account_id) FILTER (WHERE control_clean = 1) AS BIGINT) AS n_customers,
       CAST((SELECT count(*) FROM profiles) AS BIGINT) AS n_profiles,
       count(DISTINCT account_id) FILTER (WHERE control_clean = 1) / (SELECT count(*) FROM profiles) AS share
FROM panel
