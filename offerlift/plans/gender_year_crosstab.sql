-- after: campaign_panel
, by_year AS (
    SELECT CAST(year(registered_on) AS INTEGER) AS year, gender FROM prof2 WHERE registered_on IS NOT NULL
), years AS (
    SELECT DISTINCT year FROM by_year
), genders AS (
    SELECT DISTINCT gender FROM by_year
), cells AS (
    SELECT y.year, g.gender,
           (SELECT count(*) FROM by_year b WHERE b.year = y.year AND b.gender = g.gender) AS n
    FROM years y, genders g
)
SELECT year, gender, n, n / sum(n) OVER (PARTITION BY year) AS row_share FROM cells
