-- after: campaign_panel
, tall AS (
    SELECT account_id, 'age' AS feature, age AS value FROM prof2
    UNION ALL SELECT account_id, 'credit_card_limit', credit_card_limit FROM prof2
    UNION ALL SELECT account_id, 'account_age_years', round(account_age_days / 365.25, 2) FROM prof2
), placed AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place, count(*) OVER (PARTITION BY feature) AS n
    FROM tall WHERE value IS NOT NULL
), edges AS (
    SELECT DISTINCT feature, avg(value) AS edge
    FROM placed, range(1, 5) r(i)
    WHERE place IN ((i * n + 4) // 5, (i * n) // 5 + 1)
    GROUP BY feature, i
), inner_edges AS (
    SELECT feature, edge FROM edges
    JOIN (SELECT feature, min(value) AS lowest, max(value) AS highest FROM placed GROUP BY feature) USING (feature)
    WHERE edge NOT IN (lowest, highest)
), binned AS (
    SELECT t.*, CAST(CASE WHEN value IS NULL THEN -1
                          ELSE (SELECT count(*) FROM inner_edges e WHERE e.feature = t.feature AND e.edge <= t.value) END AS INTEGER) AS bin
    FROM tall t
)
SELECT account_id, feature, value, bin,
       min(value) OVER (PARTITION BY feature, bin) AS bin_min, max(value) OVER (PARTITION BY feature, bin) AS bin_max
FROM binned
