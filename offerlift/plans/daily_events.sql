WITH c AS (
    SELECT CAST(floor(time_since_test_start) AS BIGINT) AS day,
           count(*) FILTER (WHERE event = 'offer received') AS n_received,
           count(*) FILTER (WHERE event = 'offer viewed') AS n_viewed,
           count(*) FILTER (WHERE event = 'offer completed') AS n_completed,
           count(*) FILTER (WHERE event = 'transaction') AS n_transactions
    FROM customer_events GROUP BY 1
), d AS (
    SELECT CAST(range AS BIGINT) AS day FROM range((SELECT min(day) FROM c), (SELECT max(day) FROM c) + 1)
)
SELECT d.day,
       CAST(COALESCE(n_received, 0) AS BIGINT) AS n_received, CAST(COALESCE(n_viewed, 0) AS BIGINT) AS n_viewed,
       CAST(COALESCE(n_completed, 0) AS BIGINT) AS n_completed, CAST(COALESCE(n_transactions, 0) AS BIGINT) AS n_transactions,
       COALESCE(n_received, 0) > 0 AS is_send_day
FROM d LEFT JOIN c USING (day)
