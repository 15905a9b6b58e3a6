"""Clustering operators that take and return DataFrames and models.

Core k-means      assign, sampling, lots, seeding, lloyd, kmeans
Other algorithms  robust, soft, scaling, hierarchy, cells, shortcuts, incomplete
Multiple models   grouped, large_models, selection, auto_k
Using a model     profiles, quality, silhouettes, classify, balance, upkeep, promotion
Validation        input_checks, saved_runs
Shared utilities  averaging, blocks, quantiles, joins

Operators collect or broadcast only models, per-centroid aggregates and fixed-size summaries.
Anything potentially larger goes through `kentro.model.collect_centroids`, which enforces a size
limit.
"""
