"""Column expressions for fixed-point prices, timezone-naive timestamps, moving averages and crossovers."""
