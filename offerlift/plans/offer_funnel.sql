WITH c AS (
    SELECT CAST(count(*) FILTER (WHERE event = 'offer received') AS BIGINT) AS n_received,
           CAST(count(*) FILTER (WHERE event = 'offer viewed') AS BIGINT) AS n_viewed,
           CAST(count(*) FILTER (WHERE event = 'offer completed') AS BIGINT) AS n_completed
    FROM customer_events
)
SELECT *, CAST(n_viewed AS DOUBLE) / NULLIF(n_received, 0) AS view_rate,
       CAST(n_completed AS DOUBLE) / NULLIF(n_received, 0) AS completion_rate
FROM c
