-- The mean delay of every route number.
SELECT route, avg_delay_minutes, delay_records FROM route_means
