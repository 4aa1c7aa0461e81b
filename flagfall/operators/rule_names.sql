-- The names of the row rules.
SELECT unnest([
    'null_timestamp', 'dropoff_before_pickup', 'trip_too_long', 'negative_amount',
    'zero_distance_with_fare', 'impossible_speed', 'bad_passenger_count', 'missing_pickup_zone'
]) AS rule
