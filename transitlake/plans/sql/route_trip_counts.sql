-- Pairs of a route row and a trip row, per route id and names.
SELECT * FROM trip_counts
