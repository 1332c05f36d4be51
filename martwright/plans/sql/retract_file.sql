SELECT wh_fact.*, file_no, recall_no IS NOT NULL AS retracted, recall_no
FROM wh_fact
LEFT JOIN fact_sources USING (sale_id)
LEFT JOIN (SELECT file_no, min(recall_no) AS recall_no FROM file_recalls GROUP BY ALL) USING (file_no)
