-- The text in `digits` as a 64-bit integer, or null.
CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN try_cast(digits AS BIGINT) END
