-- uses: curated_by_basis
SELECT new.order_year,
       count(old.basis) AS rows_before,
       count(*) AS rows_after,
       count(old.basis) FILTER (
           old.sales != new.sales OR old.profit != new.profit
           OR old.quantity IS DISTINCT FROM new.quantity
       ) AS rows_restated,
       coalesce(sum(old.sales), 0) AS sales_before,
       sum(new.sales) AS sales_after
FROM (FROM curated_by_basis WHERE basis = 'all') new
LEFT JOIN (FROM curated_by_basis WHERE basis = 'baseline' AND landed_at < '2024-01-01') old
    USING (upload_id, record_no)
GROUP BY ALL
