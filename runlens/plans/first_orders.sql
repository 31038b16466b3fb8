-- The first 10 orders by order key.
SELECT * FROM orders ORDER BY o_orderkey LIMIT 10
