-- Every row and column of nation.
SELECT * FROM nation
