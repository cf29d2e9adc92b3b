"""Pipeline stages, an evaluator and a tuner that follow the MLlib API and work with any MLlib estimator."""
