SELECT trim(COLUMNS(*), ' ') FROM user_referrals
