SELECT DISTINCT * REPLACE (as_text(lead_id) AS lead_id) FROM lead_log SEMI JOIN leads USING (id)
