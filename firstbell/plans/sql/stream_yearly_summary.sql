-- uses: yearly_summary
SELECT * EXCLUDE (median_gain) FROM yearly_summary
