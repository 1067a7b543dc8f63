SELECT referral_id, earned, no_reward_due, reward_without_success, reward_without_transaction,
       paid_without_reward, success_without_reward, payment_before_referral, reward_not_granted, verdict
FROM flagged
