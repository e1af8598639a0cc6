WITH objects AS (
    SELECT * FROM $decoded_messages WHERE doc IS NOT NULL
), fields AS (
    UNPIVOT (
        SELECT msg_offset, COLUMNS(* EXCLUDE (msg_offset, kafka_timestamp, payload, doc)) IS NULL
        FROM objects
    ) ON COLUMNS(* EXCLUDE msg_offset) INTO NAME member_name VALUE decodes_to_null
), members AS (
    SELECT msg_offset, member.key AS member_name, member.type AS json_type
    FROM objects, json_each(doc) AS member
), issues AS (
    SELECT
        msg_offset,
        member_name,
        CASE
            WHEN decodes_to_null IS NULL THEN 'unknown'
            WHEN json_type IS NULL THEN 'missing'
            WHEN json_type = 'NULL' THEN 'null'
            WHEN decodes_to_null THEN 'wrong_type'
        END AS issue
    FROM fields FULL JOIN members USING (msg_offset, member_name)
)
SELECT
    member_name,
    issue,
    count(*) AS message_count,
    min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen
FROM issues JOIN trip_messages USING (msg_offset)
WHERE issue IS NOT NULL
GROUP BY 1, 2
