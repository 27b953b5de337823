-- The registry written as a typed table and read back whole.
SELECT * FROM registry
