-- Rides at 0-based positions 2 to 500 by pickup time, then every other column, nulls first.
SELECT pos, VendorID, tpep_pickup_datetime, PULocationID, total_amount
FROM (
    SELECT *, row_number() OVER (
        ORDER BY tpep_pickup_datetime NULLS FIRST, VendorID NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
                 passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
                 store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
                 payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
                 tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
                 total_amount NULLS FIRST, congestion_surcharge NULLS FIRST) - 1 AS pos
    FROM taxi_trips
)
WHERE pos BETWEEN 2 AND 500
