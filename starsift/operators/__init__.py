"""DataFrame operators shared across jobs. All of them preserve parallelism under heavy key skew."""
