-- Economies whose months are not one gap-free run.
SELECT economy, min(month) AS first_month, max(month) AS last_month, count(*) AS rows
FROM fct_regime GROUP BY economy
HAVING count(*) <> datediff('month', min(month), max(month)) + 1
