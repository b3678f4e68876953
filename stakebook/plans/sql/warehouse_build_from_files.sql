SELECT * FROM scaled_fact_of(loaded_report_lines)
