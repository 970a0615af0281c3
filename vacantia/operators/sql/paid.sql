SELECT * FROM {{prepared postings}} WHERE pay IS NOT NULL
