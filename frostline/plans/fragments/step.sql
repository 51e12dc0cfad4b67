-- Null where the difference is NaN, which would otherwise compare as greater than any limit.
nullif(abs(temperature - last_temperature), 'NaN'::DOUBLE)
