SELECT DISTINCT salary_frequency FROM postings
