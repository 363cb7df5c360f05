-- uses: curated_by_basis
SELECT * EXCLUDE (basis, upload_id, record_no, landed_at)
FROM curated_by_basis
WHERE basis = 'all'
