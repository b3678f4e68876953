SELECT * FROM scaled_fact_of(report_lines)
