-- The landed files that a load takes.
SELECT * FROM landing_files WHERE ends_with(file_name, '.csv')
