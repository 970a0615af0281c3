SELECT nullif(job_id, '') AS Job_ID, agency AS Agency, posting_type AS Posting_Type,
       nullif(num_of_positions, '') AS num_Of_Positions, business_title AS Business_Title,
       civil_service_title AS Civil_Service_Title, nullif(title_code, '') AS Title_Code,
       job_category AS Job_Category,
       nullif(full_time_part_time_indicator, '') AS Full_Time_Part_Time_indicator,
       salary_range_from AS Salary_Range_From, salary_range_to AS Salary_Range_To,
       salary_frequency AS Salary_Frequency, work_location AS Work_Location,
       nullif(hours_shift, '') AS Hours_Shift, posting_date AS Posting_Date,
       post_until AS Post_Until, posting_updated AS Posting_Updated, process_date AS Process_Date,
       num_positions, salary_annual_from, salary_annual_to, salary_mid_annual, degree_level,
       posting_year, posting_month, posting_quarter, days_since_posted, salary_band, is_full_time
FROM {{prepared postings}}
