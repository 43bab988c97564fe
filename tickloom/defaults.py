"""Default price feed settings. Operators and jobs accept overrides as parameters."""

# Allowed lateness for out-of-order ticks.
LATENESS_SECONDS = 10

# Lookahead horizon for finding the next higher or lower price.
HORIZON_SECONDS = 20

# Z-score documents are stored in collections named with this prefix followed by the window label.
COLLECTION_PREFIX = "price-zscore-"
