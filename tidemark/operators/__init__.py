"""DataFrame operators over long series rows: windows, fences, models, forecasts, reports."""
