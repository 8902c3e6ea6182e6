-- after: campaign_panel
, listed AS (
    SELECT DISTINCT id AS offer_id, channel FROM (SELECT id, unnest(channels) AS channel FROM offer_catalog) WHERE channel IS NOT NULL
), days AS (
    SELECT CAST(d AS INTEGER) AS day FROM range(0, 11) r(d)
), known AS (
    SELECT l.channel, d.day, a.*
    FROM listed l JOIN attr a USING (offer_id) JOIN days d ON a.wave + d.day <= (SELECT max(t) FROM flat)
)
SELECT c.channel, d.day,
       count(k.wave) AS n_sends,
       CAST(count(*) FILTER (WHERE k.first_view <= k.wave + d.day) AS DOUBLE) / NULLIF(count(k.wave), 0) AS viewed_share,
       count(*) FILTER (WHERE k.offer_type IN ('bogo', 'discount')) AS n_redeemable,
       CAST(count(*) FILTER (WHERE k.offer_type IN ('bogo', 'discount') AND k.first_comp <= k.wave + d.day) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE k.offer_type IN ('bogo', 'discount')), 0) AS completed_share
FROM (SELECT DISTINCT channel FROM listed) c CROSS JOIN days d
LEFT JOIN known k ON k.channel = c.channel AND k.day = d.day
GROUP BY c.channel, d.day
