-- Orders with status F per customer nation.
SELECT n.n_name AS nation, count(*) AS orders
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey
WHERE o.o_orderstatus = 'F' GROUP BY n.n_name
