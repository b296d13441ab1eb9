SELECT route, delay_records, total_minutes, avg_delay_minutes FROM route_means
