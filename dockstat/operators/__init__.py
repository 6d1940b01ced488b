"""Table operators: DataFrame-in, DataFrame-out building blocks of every job."""
