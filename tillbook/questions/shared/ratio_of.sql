-- A quotient to two decimals, halves away from zero; null for a zero divisor.
CREATE OR REPLACE FUNCTION ratio_of(dividend DECIMAL(22, 2), divisor DECIMAL(22, 2))
RETURNS DOUBLE
RETURN round(try_divide(dividend, divisor), 2)
