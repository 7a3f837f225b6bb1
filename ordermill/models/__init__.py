"""Statistical models of prices, products, ratings and revenue, fitted on all clean orders."""
