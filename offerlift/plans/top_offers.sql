-- after: segment_policy
, labels AS (
    SELECT printf('%s min=%.0f desc=%.0f dur=%.0f', c.offer_type, c.min_value, c.discount_value, c.duration) AS label
    FROM policy p JOIN cat c ON c.offer_id = p.best_offer_id WHERE p.send
), counts AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM labels GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM counts ORDER BY n DESC, label LIMIT 5
