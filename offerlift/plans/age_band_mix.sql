-- after: campaign_panel
, banded AS (
    SELECT 'age' AS dimension,
           CASE WHEN age > 17 AND age <= 30 THEN '(17,30]'
                WHEN age > 30 AND age <= 45 THEN '(30,45]'
                WHEN age > 45 AND age <= 60 THEN '(45,60]'
                WHEN age > 60 AND age <= 75 THEN '(60,75]'
                WHEN age > 75 AND age <= 110 THEN '(75,110]'
                ELSE 'missing' END AS band
    FROM prof2
    UNION ALL
    SELECT 'limit',
           CASE WHEN credit_card_limit > 0 AND credit_card_limit <= 30000 THEN '(0,30000]'
                WHEN credit_card_limit > 30000 AND credit_card_limit <= 50000 THEN '(30000,50000]'
                WHEN credit_card_limit > 50000 AND credit_card_limit <= 80000 THEN '(50000,80000]'
                WHEN credit_card_limit > 80000 AND credit_card_limit <= 100000 THEN '(80000,100000]'
                WHEN credit_card_limit > 100000 AND credit_card_limit <= 120000 THEN '(100000,120000]'
                WHEN credit_card_limit > 120000 AND credit_card_limit <= 1e9 THEN '(120000,1e9]'
                ELSE 'missing' END
    FROM prof2
)
SELECT dimension, band, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM banded
GROUP BY 1, 2
