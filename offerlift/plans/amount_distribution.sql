-- after: campaign_panel
, tx AS (
    SELECT amount AS v FROM flat WHERE event = 'transaction' AND amount IS NOT NULL
), st AS (
    SELECT quantile_cont(v, 0.99) AS p99, avg(v) AS mean, quantile_cont(v, 0.5) AS median, max(v) AS max FROM tx
), trimmed AS (
    SELECT v FROM tx WHERE v < (SELECT p99 FROM st)
), bounds AS (
    SELECT min(v) AS lo0, max(v) AS hi0, (max(v) - min(v)) / 40.0 AS w FROM trimmed
), edges AS (
    SELECT CAST(k AS INTEGER) AS bin, lo0 + (k - 1) * w AS lo, lo0 + k * w AS hi, hi0
    FROM bounds, range(1, 41) r(k)
)
SELECT e.bin, e.lo, e.hi,
       (SELECT count(*) FROM trimmed t WHERE t.v >= e.lo AND (t.v < e.hi OR (e.bin = 40 AND t.v = e.hi0))) AS n,
       st.p99, st.mean, st.median, st.max
FROM edges e, st
