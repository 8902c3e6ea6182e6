-- after: campaign_panel
, ages AS (
    SELECT gender, age FROM prof2 WHERE age IS NOT NULL
), bandwidths AS (
    SELECT gender, count(*) AS n, stddev_samp(age) * pow(count(*), -0.2) AS b
    FROM ages GROUP BY 1
    HAVING count(*) >= 2 AND stddev_samp(age) > 0
), density_grid AS (
    SELECT CAST(x AS DOUBLE) AS x FROM range(10, 121) r(x)
)
SELECT w.gender, g.x,
       sum(exp(-0.5 * pow((g.x - a.age) / w.b, 2)) / sqrt(2 * pi())) / (w.n * w.b) AS density
FROM bandwidths w JOIN ages a ON a.gender = w.gender, density_grid g
GROUP BY w.gender, g.x, w.n, w.b
