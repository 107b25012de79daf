SELECT by_who, what_page FROM access_logs
