SELECT nullif(trim(COLUMNS(*), ' '), 'null') FROM user_referrals
