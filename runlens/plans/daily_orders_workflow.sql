SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, count(DISTINCT CAST(o_orderdate AS DATE)) + max(CASE WHEN o_orderdate IS NULL THEN 1 ELSE 0 END) AS days,
       count(*) AS orders, sum(o_totalprice) AS revenue
FROM orders GROUP BY 1
