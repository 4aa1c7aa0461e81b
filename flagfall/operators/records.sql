-- The raw records that the trip statements start from.
SELECT * FROM raw_trips
