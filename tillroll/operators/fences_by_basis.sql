-- uses: measure_values
-- Exact fences on two bases: 'all' lines, and the 'baseline' of those that landed before 2024.
WITH sorted AS (
    SELECT 'all' AS basis, measure, list(value ORDER BY value) AS ascending
    FROM measure_values
    GROUP BY measure
    UNION ALL
    SELECT 'baseline', measure, list(value ORDER BY value)
    FROM measure_values
    WHERE landed_at < '2024-01-01'
    GROUP BY measure
)
SELECT basis, measure,
       ascending[ceil(len(ascending) / 4)::BIGINT] AS q1,
       ascending[ceil(3 * len(ascending) / 4)::BIGINT] AS q3,
       CASE WHEN isfinite(q1) AND isfinite(q3) THEN q1 - 1.5 * (q3 - q1) END AS lower_fence,
       CASE WHEN isfinite(q1) AND isfinite(q3) THEN q3 + 1.5 * (q3 - q1) END AS upper_fence
FROM sorted
