SELECT job_id, num_of_positions, num_positions FROM {{prepared postings}}
