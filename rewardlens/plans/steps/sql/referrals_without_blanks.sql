SELECT nullif(trim(COLUMNS(*), ' '), '') FROM user_referrals
