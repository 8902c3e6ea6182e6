SELECT 'id' AS "column", 'string' AS data_type, count(DISTINCT id) AS n_distinct,
       100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) AS pct_missing FROM profiles
UNION ALL
SELECT 'gender', 'string', count(DISTINCT gender), 100.0 * count(*) FILTER (WHERE gender IS NULL) / count(*) FROM profiles
UNION ALL
SELECT 'age', 'double', count(DISTINCT age), 100.0 * count(*) FILTER (WHERE age IS NULL) / count(*) FROM profiles
UNION ALL
SELECT 'registered_on', 'bigint', count(DISTINCT registered_on),
       100.0 * count(*) FILTER (WHERE registered_on IS NULL) / count(*) FROM profiles
UNION ALL
SELECT 'credit_card_limit', 'double', count(DISTINCT credit_card_limit),
       100.0 * count(*) FILTER (WHERE credit_card_limit IS NULL) / count(*) FROM profiles
