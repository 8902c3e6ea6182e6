-- after: campaign_panel
, summary AS (
    SELECT p.account_id, p.gender, p.incomplete_profile,
           CAST(count(*) FILTER (WHERE f.event = 'transaction') AS BIGINT) AS n_transactions,
           COALESCE(sum(f.amount) FILTER (WHERE f.event = 'transaction'), 0.0) AS total_spend,
           COALESCE(avg(f.amount) FILTER (WHERE f.event = 'transaction'), 0.0) AS avg_ticket,
           CAST(count(*) FILTER (WHERE f.event = 'offer completed') AS BIGINT) AS n_completed
    FROM prof2 p LEFT JOIN flat f ON f.account_id = p.account_id
    GROUP BY 1, 2, 3
), summary2 AS (
    SELECT s.*, CAST(n_completed > 0 AS INTEGER) AS completed_any,
           CAST((SELECT count(*) FROM attr a WHERE a.account_id = s.account_id AND a.first_comp IS NOT NULL
                  AND (a.first_view IS NULL OR a.first_view > a.first_comp)) AS BIGINT) AS n_blind
    FROM summary s
)
SELECT * FROM summary2
