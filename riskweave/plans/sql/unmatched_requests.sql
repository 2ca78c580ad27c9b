SELECT * FROM report_requests ANTI JOIN borrowers USING (client_id)
