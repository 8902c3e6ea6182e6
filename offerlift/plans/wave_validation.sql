-- after: campaign_panel
, rec AS (
    SELECT r.*, COALESCE(NULLIF(r.value."offer id", ''), r.value.offer_id) AS offer_id
    FROM customer_events r WHERE r.event = 'offer received'
), per_customer AS (
    SELECT time_since_test_start AS wave, account_id, count(DISTINCT offer_id) AS n_offers
    FROM rec GROUP BY 1, 2
), rows AS (
    SELECT time_since_test_start AS wave, count(*) AS n_received_rows,
           count(DISTINCT (account_id, offer_id)) AS n_sends
    FROM rec GROUP BY 1
), uniq AS (
    SELECT wave, count(*) AS n_distinct_rows
    FROM (SELECT DISTINCT time_since_test_start AS wave, account_id, event, value FROM rec) GROUP BY 1
)
SELECT r.wave, CAST(r.n_received_rows AS BIGINT) AS n_received_rows, CAST(r.n_sends AS BIGINT) AS n_sends,
       CAST(r.n_received_rows - u.n_distinct_rows AS BIGINT) AS n_repeated_rows,
       CAST((SELECT count(*) FROM per_customer p WHERE p.wave = r.wave AND p.n_offers >= 2) AS BIGINT) AS n_multi_offer
FROM rows r JOIN uniq u USING (wave)
