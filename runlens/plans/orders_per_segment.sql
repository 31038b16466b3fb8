-- Orders per market segment of the ordering customer.
SELECT c.c_mktsegment, count(*) AS orders FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1
