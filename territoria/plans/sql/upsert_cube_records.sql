-- Current cube table: latest load per record key.
WITH {current_cube}
SELECT source, geo, time_period, dims, value, id, created_at FROM cur
