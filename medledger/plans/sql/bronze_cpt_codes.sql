-- Procedure code lines as they are (their names are already normalized).
SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, file_path
FROM cpt_files
