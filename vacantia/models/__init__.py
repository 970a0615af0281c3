"""Jobs that fit models to the postings: pay bands, effects, classifiers and forecasts."""
