-- uses: staged_cells
SELECT table_name, line_no, column_name, cell, problem FROM staged_cells WHERE problem IS NOT NULL
