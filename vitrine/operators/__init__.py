"""The data work: market figures, history checks, catalogue, ingest, features, models, forecasts, alerts."""
