-- uses: measure_values, fences_by_basis
SELECT measure, count(value) AS value_count, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence) AS clipped_low,
       count(*) FILTER (value > upper_fence) AS clipped_high
FROM (VALUES ('sales'), ('profit'), ('quantity')) measures(measure)
LEFT JOIN (FROM fences_by_basis WHERE basis = 'all') USING (measure)
LEFT JOIN measure_values USING (measure)
GROUP BY ALL
