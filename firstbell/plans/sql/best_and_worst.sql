-- uses: analysis_report
SELECT best_company, best_year, best_gain, worst_company, worst_year, worst_gain FROM analysis_report
