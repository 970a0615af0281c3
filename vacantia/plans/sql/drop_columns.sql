SELECT * EXCLUDE (job_description, minimum_qual_requirements, preferred_skills,
                  additional_information, to_apply, recruitment_contact, residency_requirement,
                  work_location_1, division_work_unit)
FROM postings
