-- uses: series_statistics
SELECT * EXCLUDE (series) FROM series_statistics WHERE series = 'number_of_contracts'
