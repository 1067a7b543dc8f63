SELECT * FROM (
    SELECT referral_id, referrer_id, referee_id,
           (referee_id = referrer_id) IS TRUE AS same_id,
           EXISTS (FROM member_log WHERE user_id = referrer_id AND digits_of(phone_number) = digits_of(referee_phone))
               AS same_phone
    FROM current_referrals
)
WHERE same_id OR same_phone
