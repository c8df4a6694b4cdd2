-- Ride totals rounded to cents, halves away from zero on the shortest decimal text.
SELECT total_amount,
       CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS rounded
FROM taxi_trips
