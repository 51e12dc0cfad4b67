-- The text in `digits` read as a Java floating-point literal, or null.
CASE
    WHEN regexp_full_match(digits, '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)')
        THEN try_cast(rtrim(digits, 'fFdD') AS DOUBLE)
    WHEN regexp_full_match(digits, '(?i)[+-]?0x([\da-f]+\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+[fd]?')
        THEN if(starts_with(digits, '-'), -1.0, 1.0)::DOUBLE
            * try_cast(replace(regexp_extract(digits, '(?i)0x[^p]+'), '.', '') AS UBIGINT)
            * pow(2, try_cast(regexp_extract(digits, '(?i)p([+-]?\d+)', 1) AS INTEGER))
            / pow(16, length(regexp_extract(digits, '(?i)\.([^p]*)', 1)))
END
