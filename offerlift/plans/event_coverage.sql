SELECT event, CAST(count(*) AS BIGINT) AS n_events, min(time_since_test_start) AS first_t,
       max(time_since_test_start) AS last_t, CAST(count(DISTINCT account_id) AS BIGINT) AS n_customers
FROM customer_events GROUP BY event
