-- after: campaign_panel
SELECT wave, CAST(count(*) FILTER (WHERE W = 1) AS BIGINT) AS n_treated,
       CAST(count(*) FILTER (WHERE W = 0) AS BIGINT) AS n_untreated,
       CAST(count(*) FILTER (WHERE control_clean = 1) AS BIGINT) AS n_clean_control,
       count(*) FILTER (WHERE control_clean = 1) / count(*) AS clean_share
FROM panel GROUP BY wave
