"""Fitted models.

Spark aggregates the rows into sufficient statistics whose size does not depend on the data, NumPy solves the
resulting small system, and the fitted model is applied to the rows as a column expression.
"""
