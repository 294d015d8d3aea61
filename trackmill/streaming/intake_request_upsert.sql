-- DuckDB also takes NaN, Infinity and trailing commas as JSON, so those are looked for outside of strings.
WITH messages AS (
    SELECT DISTINCT message_id, received_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) THEN payload END AS document
    FROM intake_messages
), fields AS (
    SELECT message_id, received_at, document IS NOT NULL AS is_object,
           list_reverse(json_keys(document)) AS field_names,
           list_reverse(json_extract(document, '$.*')) AS field_values,
           field_values[list_position(field_names, 'ref')] AS ref_json,
           field_values[list_position(field_names, 'version')] AS version_json,
           field_values[list_position(field_names, 'action')] AS action_json,
           field_values[list_position(field_names, 'board')] AS board_json
    FROM messages
), typed AS (
    SELECT *,
           CASE json_type(ref_json) WHEN 'VARCHAR' THEN nullif(ref_json ->> '$', '') END AS request_ref,
           CASE json_type(version_json) WHEN 'UBIGINT' THEN nullif(TRY_CAST(version_json AS INT), 0) END
               AS request_version,
           action_json ->> '$' AS request_action,
           (SELECT min(board_id) FROM boards
            WHERE json_type(board_json) = 'VARCHAR' AND board_code = (board_json ->> '$')) AS board_id
    FROM fields
), winners AS (
    SELECT *, min(received_at) OVER (PARTITION BY request_ref) AS first_received_at,
           field_values[list_position(field_names, 'title')] AS title_json,
           field_values[list_position(field_names, 'requester')] AS requester,
           json_extract(requester, '$.*')[-list_position(list_reverse(json_keys(requester)), 'email')]
               AS email_json
    FROM typed
    WHERE request_ref IS NOT NULL AND request_version IS NOT NULL
      AND (request_action = 'delete' OR (request_action = 'upsert' AND board_id IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY request_ref ORDER BY request_version DESC, message_id DESC) = 1
)
SELECT request_ref, request_version, message_id, board_id,
       CASE json_type(title_json) WHEN 'VARCHAR' THEN title_json ->> '$' END AS title,
       CASE json_type(email_json) WHEN 'VARCHAR' THEN email_json ->> '$' END AS requester_email,
       first_received_at
FROM winners
WHERE request_action = 'upsert'
