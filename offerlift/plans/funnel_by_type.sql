-- after: campaign_panel
, c AS (
    SELECT k.offer_type,
           count(*) FILTER (WHERE f.event = 'offer received') AS n_received,
           count(*) FILTER (WHERE f.event = 'offer viewed') AS n_viewed,
           count(*) FILTER (WHERE f.event = 'offer completed') AS n_completed
    FROM flat f JOIN cat k ON k.offer_id = f.offer_id
    GROUP BY 1
), t AS (SELECT DISTINCT offer_type FROM cat)
SELECT t.offer_type, CAST(COALESCE(n_received, 0) AS BIGINT) AS n_received,
       CAST(COALESCE(n_viewed, 0) AS BIGINT) AS n_viewed, CAST(COALESCE(n_completed, 0) AS BIGINT) AS n_completed,
       CAST(n_viewed AS DOUBLE) / NULLIF(n_received, 0) AS view_rate,
       CAST(n_completed AS DOUBLE) / NULLIF(n_received, 0) AS completion_rate
FROM t LEFT JOIN c USING (offer_type)
