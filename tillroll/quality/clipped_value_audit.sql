-- uses: measure_values, iqr_fences_exact
SELECT upload_id, record_no, measure, order_id,
       if(value < lower_fence, 'low', 'high') AS side,
       value AS original_value,
       if(value < lower_fence, lower_fence, upper_fence) AS clipped_value
FROM measure_values
JOIN iqr_fences_exact USING (measure)
WHERE value NOT BETWEEN lower_fence AND upper_fence
