"""staylens: outcome modelling on large tables of hospital stays, as Spark jobs.

The package prepares cohorts from raw stay extracts (deduplication, merges,
code crosswalks, multi-hot encoding, missing-data checks, repeatable splits),
screens candidate predictors while always keeping the ones a domain expert
marks as required ("knowledge" variables), and fits and evaluates regression,
penalised, quantile, joint, survival and forest models.  Every pass over rows
runs on Spark executors; the driver only holds model-sized state.
"""

__all__ = ["sources", "operators", "functions", "models", "plans"]
