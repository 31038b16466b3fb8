SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month, r.r_name AS region, c.c_mktsegment AS segment,
       count(*) AS lines, count(DISTINCT l.l_orderkey) AS orders,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l
LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
GROUP BY 1, 2, 3
