"""The jobs: cleaning and publishing, reports, text preparation, models
and recommendation.  Each function takes DataFrames and parameters and
returns a DataFrame; none reads or writes files."""
