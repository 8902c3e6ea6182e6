-- after: campaign_panel
, counted AS (
    SELECT 'gender' AS field, gender AS value, count(*) AS n FROM prof2 GROUP BY 2
    UNION ALL
    SELECT 'registration_year', COALESCE(CAST(year(registered_on) AS VARCHAR), 'missing'), count(*) FROM prof2 GROUP BY 2
    UNION ALL
    SELECT 'offer_type', offer_type, count(*) FROM offer_catalog GROUP BY 2
    UNION ALL
    SELECT 'event', event, count(*) FROM customer_events GROUP BY 2
)
SELECT field, value, n, n / sum(n) OVER (PARTITION BY field) AS share FROM counted
