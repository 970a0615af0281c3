SELECT job_id, full_time_part_time_indicator, is_full_time FROM {{prepared postings}}
