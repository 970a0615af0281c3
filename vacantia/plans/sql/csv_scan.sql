SELECT file_id, record_no, well_formed,
       nullif(usable[list_position(header, 'Job ID')], '') AS job_id,
       nullif(usable[list_position(header, 'Agency')], '') AS agency,
       nullif(usable[list_position(header, 'Salary Range From')], '') AS salary_range_from,
       nullif(usable[list_position(header, 'Job Description')], '') AS job_description
FROM (SELECT *, CASE WHEN well_formed THEN fields END AS usable FROM {{csv_records}})
WHERE record_no > 0
