"""DataFrame -> DataFrame operators: rules, scoring, reports, evaluation, data quality,
sampling, label planting and the learned score."""
