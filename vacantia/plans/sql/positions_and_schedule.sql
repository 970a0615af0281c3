SELECT job_id, num_of_positions, num_positions, full_time_part_time_indicator, is_full_time
FROM {{prepared postings}}
