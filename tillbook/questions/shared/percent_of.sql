-- A part as a percentage of a whole, to two decimals; null for a whole of zero.
CREATE OR REPLACE FUNCTION percent_of(part DECIMAL(22, 2), whole DECIMAL(22, 2))
RETURNS DOUBLE
RETURN round(try_divide(part, whole), 4) * 100
