"""Cleaning, auditing and analysis of a club's member-referral programme on Apache Spark."""
