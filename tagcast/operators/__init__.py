"""DataFrame operators: records, cleaning, reshaping, series scans, features,
splits, configs, control decisions, monitoring and models."""
