-- The typed stop times, provided that every sequence number is readable.
SELECT trip_id, stop_id, stop_sequence FROM stop_times
