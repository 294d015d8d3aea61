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
), verdicts AS (
    SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                   WHEN request_ref IS NULL THEN 'bad_ref'
                   WHEN request_version IS NULL THEN 'bad_version'
                   WHEN coalesce(request_action, '') NOT IN ('upsert', 'delete') THEN 'bad_action'
                   WHEN request_action = 'upsert' AND board_id IS NULL THEN 'unknown_board'
                   ELSE 'accepted' END AS verdict
    FROM typed
)
SELECT message_id, received_at::DATE AS received_date, verdict,
       CASE verdict WHEN 'accepted' THEN request_ref END AS request_ref,
       CASE verdict WHEN 'accepted' THEN request_version END AS request_version,
       CASE verdict WHEN 'accepted' THEN request_action END AS request_action,
       CASE WHEN verdict = 'accepted' AND verdicts.request_action = 'upsert' THEN board_id END AS board_id
FROM verdicts
