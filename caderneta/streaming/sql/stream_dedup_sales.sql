-- One copy of each cleaned sale.
SELECT DISTINCT * FROM cleaned_sales
