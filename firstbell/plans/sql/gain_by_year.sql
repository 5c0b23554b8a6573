-- uses: yearly_summary
SELECT ipo_year, listed_count, mean_gain, median_gain FROM yearly_summary
