-- after: campaign_panel
, limited AS (
    SELECT CASE WHEN age > 17 AND age <= 30 THEN '(17,30]'
                WHEN age > 30 AND age <= 45 THEN '(30,45]'
                WHEN age > 45 AND age <= 60 THEN '(45,60]'
                WHEN age > 60 AND age <= 75 THEN '(60,75]'
                WHEN age > 75 AND age <= 110 THEN '(75,110]'
                ELSE 'missing' END AS age_band, credit_card_limit AS v
    FROM prof2
    WHERE credit_card_limit IS NOT NULL
), stats AS (
    SELECT age_band, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, avg(v) AS mean
    FROM limited GROUP BY 1
)
SELECT s.age_band, s.n, s.q1, s.median, s.q3, s.mean,
       min(l.v) FILTER (WHERE l.v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_lo,
       max(l.v) FILTER (WHERE l.v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_hi,
       count(*) FILTER (WHERE l.v < s.q1 - 1.5 * (s.q3 - s.q1) OR l.v > s.q3 + 1.5 * (s.q3 - s.q1)) AS n_outliers
FROM stats s JOIN limited l ON l.age_band = s.age_band
GROUP BY s.age_band, s.n, s.q1, s.median, s.q3, s.mean
