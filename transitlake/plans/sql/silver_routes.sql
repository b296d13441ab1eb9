-- The cleaned routes, provided that every value is readable.
SELECT * FROM routes
