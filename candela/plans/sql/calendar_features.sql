SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofmonth(date) > 25 AS INTEGER) AS end_of_month FROM b
