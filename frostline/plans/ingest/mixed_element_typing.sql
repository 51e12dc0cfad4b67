WITH classified AS (
    SELECT
        element_id,
        regexp_replace(literal, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS bare,
        CASE
            WHEN regexp_full_match(bare, '-?(0|[1-9]\d*)') AND try_cast(bare AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(bare, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN 'double'
            WHEN starts_with(bare, '"') AND json_valid(bare) THEN 'string'
            ELSE 'other'
        END AS kind
    FROM mixed_elements
)
SELECT
    element_id,
    kind,
    CASE kind WHEN 'integer' THEN bare::BIGINT END AS integer_value,
    CASE kind WHEN 'double' THEN bare::DOUBLE END AS double_value,
    CASE kind WHEN 'string' THEN json_extract_string(bare, '$') END AS string_value
FROM classified
