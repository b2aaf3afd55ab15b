"""Models fitted as Spark jobs: every pass over rows runs on executors.

The driver holds only model-sized state (Gram matrices, coefficient paths,
Hessians); rows are reduced by distributed aggregations.
"""
