-- after: segment_policy
, costs AS (
    SELECT o.offer_id, CAST(round(COALESCE((SELECT avg(a.reward_paid) FROM attr a WHERE a.offer_id = o.offer_id), o.discount_value), 2) AS DECIMAL(18, 2)) AS cost
    FROM cat o
), ranked AS (
    SELECT p.account_id, c.offer_id, p.best_cate AS cate, c.cost,
           row_number() OVER (ORDER BY c.cost > 0, CASE WHEN c.cost <= 0 THEN p.best_cate ELSE p.best_cate / CAST(c.cost AS DOUBLE) END DESC, p.account_id) AS rank
    FROM policy p JOIN costs c ON c.offer_id = p.best_offer_id
    WHERE p.send
), summed AS (
    SELECT *, sum(cost) OVER (ORDER BY rank) AS cum_cost FROM ranked
)
SELECT account_id, offer_id, cate, CAST(cost AS DOUBLE) AS cost, rank, CAST(cum_cost AS DOUBLE) AS cum_cost,
       2 * cum_cost <= (SELECT sum(cost) FROM ranked) AS funded
FROM summed
