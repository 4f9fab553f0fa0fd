-- Current records with a value below zero.
WITH {current_cube}
SELECT source, geo, time_period, dims, value FROM cur WHERE value < 0
