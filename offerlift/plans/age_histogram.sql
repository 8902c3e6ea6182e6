-- after: campaign_panel
, bounds AS (
    SELECT min(age) AS lo0, max(age) AS hi0, (max(age) - min(age)) / 20.0 AS w FROM prof2
), edges AS (
    SELECT CAST(b AS INTEGER) AS bin, lo0 + (b - 1) * w AS lo, lo0 + b * w AS hi, hi0
    FROM bounds, range(1, 21) r(b)
)
SELECT bin, lo, hi,
       (SELECT count(*) FROM prof2 p WHERE p.age >= e.lo AND (p.age < e.hi OR (e.bin = 20 AND p.age = e.hi0))) AS n
FROM edges e
UNION ALL
SELECT NULL, NULL, NULL, count(*) FROM prof2 WHERE age IS NULL
