-- after: campaign_panel
, train AS (
    SELECT *, CASE WHEN age > 17 AND age <= 30 THEN '(17,30]' WHEN age > 30 AND age <= 45 THEN '(30,45]'
                   WHEN age > 45 AND age <= 60 THEN '(45,60]' WHEN age > 60 AND age <= 75 THEN '(60,75]'
                   WHEN age > 75 AND age <= 110 THEN '(75,110]' ELSE 'missing' END AS age_band
    FROM pool WHERE wave IN (0, 7, 14)
), by_offer AS (
    SELECT gender, age_band, offer_id, avg(y_net_h7) AS m FROM train WHERE W = 1 GROUP BY ALL
), by_seg_type AS (
    SELECT gender, age_band, offer_type, avg(y_net_h7) AS m FROM train WHERE W = 1 GROUP BY ALL
), by_type AS (
    SELECT offer_type, avg(y_net_h7) AS m FROM train WHERE W = 1 GROUP BY ALL
), ctl_seg AS (
    SELECT gender, age_band, avg(y_net_h7) AS m FROM train WHERE W = 0 GROUP BY ALL
), cust AS (
    SELECT account_id, gender,
           CASE WHEN age > 17 AND age <= 30 THEN '(17,30]' WHEN age > 30 AND age <= 45 THEN '(30,45]'
                WHEN age > 45 AND age <= 60 THEN '(45,60]' WHEN age > 60 AND age <= 75 THEN '(60,75]'
                WHEN age > 75 AND age <= 110 THEN '(75,110]' ELSE 'missing' END AS age_band
    FROM prof2
), scores AS (
    SELECT c.account_id, o.offer_id, o.offer_type,
           COALESCE(bo.m, bs.m, bt.m) AS treated_mean,
           COALESCE(cs.m, (SELECT avg(y_net_h7) FROM train WHERE W = 0)) AS control_mean
    FROM cust c CROSS JOIN cat o
    LEFT JOIN by_offer bo ON bo.gender = c.gender AND bo.age_band = c.age_band AND bo.offer_id = o.offer_id
    LEFT JOIN by_seg_type bs ON bs.gender = c.gender AND bs.age_band = c.age_band AND bs.offer_type = o.offer_type
    LEFT JOIN by_type bt ON bt.offer_type = o.offer_type
    LEFT JOIN ctl_seg cs ON cs.gender = c.gender AND cs.age_band = c.age_band
), scores2 AS (
    SELECT *, treated_mean - control_mean AS cate FROM scores
), best AS (
    SELECT * FROM (
        SELECT account_id, offer_id, offer_type, cate,
               row_number() OVER (PARTITION BY account_id ORDER BY cate DESC, offer_id) AS rn
        FROM scores2 WHERE cate IS NOT NULL) WHERE rn = 1
), policy AS (
    SELECT p.account_id, b.offer_id AS best_offer_id, b.offer_type AS best_type, b.cate AS best_cate,
           COALESCE(b.cate > 0, false) AS send
    FROM prof2 p LEFT JOIN best b USING (account_id)
), tr AS (
    SELECT * FROM panel WHERE wave NOT IN (0, 7, 14) AND (W = 1 OR control_clean = 1)
)
