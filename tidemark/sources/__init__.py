"""Sources and sinks: input tables, versioned feeds, uploaded CSV files, generated metrics."""
