SELECT DISTINCT ON (access_id) access_id, by_who, what_page, access_type, access_time, received_at
FROM access_logs
