SELECT * EXCLUDE (line, field) FROM gtf_records
