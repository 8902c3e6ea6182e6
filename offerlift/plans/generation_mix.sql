-- after: campaign_panel
, generations AS (
    SELECT CASE WHEN 2018 - age <= 1964 THEN 'boomer'
                WHEN 2018 - age <= 1980 THEN 'gen_x'
                WHEN 2018 - age <= 1996 THEN 'millennial'
                ELSE 'gen_z' END AS generation
    FROM prof2
    WHERE incomplete_profile = 0
)
SELECT generation, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM generations GROUP BY 1
