-- uses: histograms
SELECT * FROM histograms WHERE series IN ('summa', 'loan_summa')
