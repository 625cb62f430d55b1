SELECT * FROM updates
