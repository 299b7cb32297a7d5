-- uses: priced_sales
SELECT * EXCLUDE (month_of_transaction) FROM priced_sales
