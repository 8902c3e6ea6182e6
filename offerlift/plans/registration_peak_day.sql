-- after: campaign_panel
, per_day AS (
    SELECT incomplete_profile, registered_on, count(*) AS n
    FROM prof2 WHERE registered_on IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY incomplete_profile ORDER BY n DESC, registered_on) AS r,
           sum(n) OVER (PARTITION BY incomplete_profile) AS rows_in_group,
           count(*) OVER (PARTITION BY incomplete_profile) AS n_days
    FROM per_day
)
SELECT incomplete_profile, registered_on AS peak_day, n AS peak_n, n / rows_in_group AS peak_share, n_days
FROM ranked WHERE r = 1
