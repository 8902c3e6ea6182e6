-- after: segment_policy
, req AS (SELECT DISTINCT account_id FROM customer_events)
SELECT r.account_id,
       CASE WHEN p.account_id IS NULL THEN 'unknown' WHEN NOT p.send THEN 'no_offer' ELSE 'offer' END AS status,
       CASE WHEN p.send THEN c.offer_id END AS offer_id, CASE WHEN p.send THEN c.offer_type END AS offer_type,
       CASE WHEN p.send THEN c.min_value END AS min_value, CASE WHEN p.send THEN c.discount_value END AS discount_value,
       CASE WHEN p.send THEN c.duration END AS duration, CASE WHEN p.send THEN p.best_cate END AS expected_uplift
FROM req r LEFT JOIN policy p USING (account_id) LEFT JOIN cat c ON c.offer_id = p.best_offer_id
