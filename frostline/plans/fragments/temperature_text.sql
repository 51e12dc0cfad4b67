-- `temperature` as the shortest decimal that reads back the same, in Java notation.
CASE
    WHEN isnan(temperature) THEN 'NaN'
    WHEN isinf(temperature) THEN if(temperature < 0, '-Infinity', 'Infinity')
    WHEN temperature = 0 OR (abs(temperature) >= 1e-3 AND abs(temperature) < 1e7)
        THEN temperature::VARCHAR
    ELSE list_transform(
        [trim(replace(split_part(abs(temperature)::VARCHAR, 'e', 1), '.', ''), '0')],
        lambda digits: if(temperature < 0, '-', '')
            || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E'
            || round(log10(abs(temperature)) - log10(('.' || digits)::DOUBLE) - 1)::INTEGER
    )[1]
END
