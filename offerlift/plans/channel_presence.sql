SELECT channel, CAST(count(DISTINCT id) AS BIGINT) AS n_offers
FROM (SELECT id, unnest(channels) AS channel FROM offer_catalog)
GROUP BY channel
