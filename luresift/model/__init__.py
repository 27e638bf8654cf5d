"""TF-IDF features and the logistic regression model.

A model is a table of ``(feature_id, block, term, idf, coef)`` with one extra row for the intercept,
so it can be saved as Parquet, queried with SQL and read without this package.
"""
