-- uses: histograms
SELECT * FROM histograms WHERE series IN ('date', 'hour', 'minute', 'second')
