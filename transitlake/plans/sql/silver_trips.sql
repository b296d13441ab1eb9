-- The typed trips, provided that every value is readable.
SELECT * FROM trips
