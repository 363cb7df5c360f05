-- uses: measure_values
WITH RECURSIVE history AS (
    SELECT measure, 0 AS round_no, NULL::BIGINT AS value_count,
           NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence,
           list(value ORDER BY value) AS remaining
    FROM measure_values
    WHERE isfinite(value)
    GROUP BY measure
    UNION ALL
    SELECT measure, round_no + 1, len(remaining), low, high,
           [value FOR value IN remaining IF value BETWEEN low AND high]
    FROM (
        SELECT *,
               remaining[ceil(len(remaining) / 4)::BIGINT] AS q1,
               remaining[ceil(3 * len(remaining) / 4)::BIGINT] AS q3,
               q1 - 1.5 * (q3 - q1) AS low,
               q3 + 1.5 * (q3 - q1) AS high
        FROM history
        WHERE value_count IS DISTINCT FROM len(remaining)
    )
)
SELECT * EXCLUDE (remaining), value_count - len(remaining) AS removed_count
FROM history
WHERE round_no > 0
