SELECT * FROM upload_rows
