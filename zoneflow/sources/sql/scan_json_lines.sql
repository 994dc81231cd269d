WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM income_lines WHERE trim(raw_line, ' ') <> ''
), checked AS (
    SELECT line_id, doc, coalesce(
        json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$._id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$.district_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$."neigh_name "'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, '$.district_name'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, '$.info'), 'NULL') IN ('NULL', 'ARRAY')
        AND NOT list_contains(list_transform(json_extract(doc, '$.info[*]'), lambda e:
            coalesce(json_type(e), 'NULL') IN ('NULL', 'OBJECT')
            AND coalesce(json_type(e, '$.year'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(e, '$.pop'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(e, '$.RFD'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')), false),
        false) AS is_valid
    FROM documents
), entries AS (
    SELECT line_id, unnest(list) AS entry, generate_subscripts(list, 1)::INT AS entry_no
    FROM (SELECT line_id, json_extract(doc, '$.info[*]') AS list FROM checked WHERE is_valid)
)
SELECT line_id, entry_no, is_valid,
    (doc ->> '$._id')::BIGINT AS record_id, doc ->> '$."neigh_name "' AS neigh_name,
    (doc ->> '$.district_id')::BIGINT AS district_id, doc ->> '$.district_name' AS district_name,
    (entry ->> '$.year')::BIGINT AS year, (entry ->> '$.pop')::BIGINT AS pop, (entry ->> '$.RFD')::DOUBLE AS rfd
FROM (SELECT line_id, is_valid, CASE WHEN is_valid THEN doc END AS doc FROM checked)
LEFT JOIN entries USING (line_id)
