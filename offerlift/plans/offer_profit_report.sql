-- after: sent_and_unsent
, control AS (SELECT avg(y) AS m FROM unsent WHERE n_active_offers = 0)
, totals AS (
    SELECT offer_id, count(*) AS n_sends, sum(reward_paid) AS reward_cost,
           COALESCE(sum(reward_paid) FILTER (WHERE view_before_comp = 0), 0.0) AS unseen_cost,
           count(*) FILTER (WHERE n_active_offers = 0) AS n_isolated,
           avg(y) FILTER (WHERE n_active_offers = 0) - (SELECT m FROM control) AS effect
    FROM sent GROUP BY offer_id
)
SELECT o.offer_id, o.offer_type, COALESCE(n_sends, 0) AS n_sends, COALESCE(reward_cost, 0.0) AS reward_cost, COALESCE(unseen_cost, 0.0) AS unseen_cost,
       unseen_cost / NULLIF(reward_cost, 0) AS unseen_share, COALESCE(n_isolated, 0) AS n_isolated, effect,
       effect * n_sends AS net_gain, effect * n_sends / NULLIF(reward_cost, 0) AS gain_per_cost
FROM cat o LEFT JOIN totals t USING (offer_id)
