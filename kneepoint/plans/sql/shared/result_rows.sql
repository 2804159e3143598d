-- The first data line of every result file.
-- uses: csv_rows
SELECT * FROM csv_rows WHERE file_name = 'result.csv' AND row_no = 1
