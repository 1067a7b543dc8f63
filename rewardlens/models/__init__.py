"""Statistical models of referrals and referrers, built on Spark ML and aggregations."""
