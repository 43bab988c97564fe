WITH @usable_rows
SELECT DISTINCT * FROM usable_rows
