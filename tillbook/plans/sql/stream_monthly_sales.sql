-- uses: monthly_sales
SELECT * FROM monthly_sales
