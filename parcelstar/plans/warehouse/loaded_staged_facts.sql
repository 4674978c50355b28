-- uses: typed_fact_lines, load_staged_star
SELECT *
FROM typed_fact_lines
SEMI JOIN (FROM load_staged_star WHERE table_name = 'staged_facts' AND outcome = 'loaded') USING (line_no)
