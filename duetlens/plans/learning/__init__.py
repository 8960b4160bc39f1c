"""Model fitting. Spark reduces the data to sums or coefficients, and only those are collected to the driver."""
