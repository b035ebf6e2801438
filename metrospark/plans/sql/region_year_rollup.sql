SELECT * FROM rollup_rows
