"""perilscope: natural-hazard risk analytics on Spark.

Raw disaster exports become state-tagged, imputed events; events become per-state hazard
baselines and a historical vulnerability index; baselines combined with landed weather
forecasts give occurrence probabilities, annual losses, reserve budgets and priority tiers.
Every job is a DataFrame plan, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
