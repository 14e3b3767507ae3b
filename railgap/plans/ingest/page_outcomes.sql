-- uses: latest_pages
SELECT pull_id, start_idx, page_id, service_name, attempts, outcome, record_count FROM latest_pages
