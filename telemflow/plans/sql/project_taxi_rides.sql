-- Ride rows projected onto the five-field taxi-ride record.
SELECT VendorID AS vendorId, passenger_count, CAST(trip_distance AS FLOAT) AS trip_distance,
       payment_type, CAST(total_amount AS FLOAT) AS total_amount
FROM taxi_trips
