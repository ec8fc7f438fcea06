"""City open data: public charging orders and the site registry."""
