-- after: campaign_panel
, limited AS (
    SELECT CASE WHEN age > 17 AND age <= 30 THEN '(17,30]'
                WHEN age > 30 AND age <= 45 THEN '(30,45]'
                WHEN age > 45 AND age <= 60 THEN '(45,60]'
                WHEN age > 60 AND age <= 75 THEN '(60,75]'
                WHEN age > 75 AND age <= 110 THEN '(75,110]'
                ELSE 'missing' END AS age_band, gender, credit_card_limit AS v
    FROM prof2
    WHERE credit_card_limit IS NOT NULL
)
SELECT age_band,
       quantile_cont(v, 0.5) FILTER (WHERE gender = 'M') AS "M",
       quantile_cont(v, 0.5) FILTER (WHERE gender = 'F') AS "F",
       quantile_cont(v, 0.5) FILTER (WHERE gender = 'O') AS "O"
FROM limited
GROUP BY 1
