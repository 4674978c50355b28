-- The staged cells that reach the warehouse.
-- uses: load_staged_star
SELECT * FROM staged_cells SEMI JOIN (FROM load_staged_star WHERE outcome = 'loaded') USING (table_name, line_no)
