"""Predictive models, trained with Spark ML.

Each job holds out the latest 28 days, trains on the rest, saves the model to `<folder>/model`,
scores every row with the reloaded model and writes the holdout metrics to `<folder>/quality.json`.
Features are hashed, so a model's size does not grow with the data and scoring needs no shuffle.
"""
