"""Training, tuning, persistence and validation of tree classifiers that predict a five-bar gain.

Trees are built from histograms aggregated across row shards. All fits in a hyperparameter search
run together and share work, whereas MLlib would run a job per level, per tree, per fit. `fitting`
contains the Spark jobs, `histograms` the per-shard computation and `trees` the tree construction.
"""
