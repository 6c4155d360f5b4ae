"""Statistical and machine learning models of customers, products, ratings and discounts."""
