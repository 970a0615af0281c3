SELECT * FROM {{keyed_changes}}
QUALIFY row_number() OVER (PARTITION BY job_id, posting_type ORDER BY changed_at DESC, change_id DESC) = 1
