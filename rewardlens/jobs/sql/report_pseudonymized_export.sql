SELECT referral_id, referrer_homeclub,
       sha256('review:' || referrer_name) AS referrer_name_token,
       sha256('review:' || digits_of(referrer_phone_number)) AS referrer_phone_token,
       sha256('review:' || referee_name) AS referee_name_token,
       sha256('review:' || digits_of(referee_phone)) AS referee_phone_token,
       num_reward_days, is_business_logic_valid
FROM report
