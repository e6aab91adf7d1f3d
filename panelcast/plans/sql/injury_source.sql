SELECT * FROM injuries WHERE season BETWEEN 2010 AND 2025
