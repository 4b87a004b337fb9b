-- uses: plausible_trips
SELECT * FROM plausible_trips WHERE month = date_trunc('month', file_month)
