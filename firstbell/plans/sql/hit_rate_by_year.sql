-- uses: yearly_summary
SELECT ipo_year, listed_count, hit_rate FROM yearly_summary
