-- uses: judged_rows
WITH RECURSIVE held AS (
    SELECT DISTINCT upload_id, order_id, row_id FROM judged_rows WHERE reject_reason IS NULL
), links AS (
    SELECT DISTINCT one.upload_id AS one, other.upload_id AS other
    FROM held one
    JOIN held other USING (order_id, row_id)
), reached AS (
    SELECT upload_id, upload_id AS member FROM raw_order_lines
    UNION
    SELECT upload_id, other FROM reached JOIN links ON member = one
)
SELECT upload_id, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY upload_id
