"""Column expressions: rounding rules, percent change, trend and display labels."""
