"""Restaurant database load and reports on sales, ingredients, stock, staff and demand."""
