-- after: campaign_panel
, monthly AS (
    SELECT incomplete_profile, strftime(registered_on, '%Y-%m') AS month, count(*) AS n
    FROM prof2 WHERE registered_on IS NOT NULL
    GROUP BY 1, 2
)
SELECT incomplete_profile, month, n, n / sum(n) OVER (PARTITION BY incomplete_profile) AS share FROM monthly
