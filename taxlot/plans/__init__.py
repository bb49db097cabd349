"""The pipeline stages and reports, each a plan over DataFrames."""
