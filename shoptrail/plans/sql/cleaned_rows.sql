-- Every valid row, as often as it came.
SELECT * FROM valid_rows
