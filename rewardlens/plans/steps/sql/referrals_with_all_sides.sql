SELECT referral_id, referral_at, updated_at, referral_source, referrer_id, referee_id, referee_name,
       referee_phone, user_referral_status_id, referral_reward_id, transaction_id,
       lead_source_category,
       is_reward_granted, reward_granted_at_local,
       transaction_status, transaction_at, transaction_location, transaction_type, transaction_at_local,
       referrer_name, referrer_phone_number, referrer_homeclub, membership_expired_date, is_deleted,
       referral_status,
       reward_value
FROM enriched
