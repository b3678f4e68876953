-- Template: adds exact_share, valuation_amount * numerator / denominator rounded half away from zero to cents.
-- Numerator and denominator are whole numbers, so that no step is approximate.
SELECT * EXCLUDE (product),
       try_cast(try(
           (sign(product) * sign(denominator)
               * ((abs(product) + abs(denominator) // 2) // abs(nullif(denominator, 0))))::decimal(36, 0) * 0.01
       ) AS decimal(18, 2)) AS exact_share
FROM (SELECT *, (valuation_amount::decimal(38, 2) * 100)::hugeint * numerator::hugeint AS product FROM $1)
