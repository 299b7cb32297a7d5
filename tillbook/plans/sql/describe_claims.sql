-- uses: series_statistics
SELECT series AS column_name, * EXCLUDE (series) FROM series_statistics WHERE series <> 'number_of_contracts'
