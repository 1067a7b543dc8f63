SELECT * FROM distinct_referrals
