"""Supervised learning on tabular data: splits, preprocessing, MLlib models and evaluation.

Fitting collects only bounded-size state to the driver, such as one mean per column. Categorical
levels can have high cardinality, so they stay in a DataFrame.
"""
