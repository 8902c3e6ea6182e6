-- after: campaign_panel
, plain AS (
    SELECT translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, min(id) AS only_id, count(DISTINCT id) AS n
    FROM offer_catalog GROUP BY 1
), offer_events AS (
    SELECT f.account_id, f.event, CASE WHEN o.id IS NOT NULL THEN o.id WHEN p.n = 1 THEN p.only_id END AS offer_id, f.amount, f.reward, f.t
    FROM flat f
    LEFT JOIN offer_catalog o ON o.id = f.offer_id
    LEFT JOIN plain p ON p.plain = translate(trim(f.offer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    WHERE f.event IN ('offer received', 'offer viewed', 'offer completed')
)
SELECT DISTINCT * FROM offer_events WHERE offer_id IS NOT NULL
UNION ALL
SELECT account_id, event, NULL, amount, reward, t FROM flat WHERE event = 'transaction' AND amount IS NOT NULL
