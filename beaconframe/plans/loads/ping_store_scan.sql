SELECT document_id, stored_at, readable, client_id, test, len(addon_ids)::INTEGER AS active_addons
FROM uploads
WHERE doc_type = 'testpilottest' AND submission_date = '20170211' AND app_name = 'Browser'
