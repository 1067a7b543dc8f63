SELECT coalesce(nullif(concat_ws(',',
           if(earned, 'earned', NULL),
           if(no_reward_due, 'no_reward_due', NULL),
           if(reward_without_success, 'reward_without_success', NULL),
           if(reward_without_transaction, 'reward_without_transaction', NULL),
           if(paid_without_reward, 'paid_without_reward', NULL),
           if(success_without_reward, 'success_without_reward', NULL),
           if(payment_before_referral, 'payment_before_referral', NULL),
           if(reward_not_granted, 'reward_not_granted', NULL)), ''), 'none') AS rules,
       verdict,
       verdict IS TRUE AND rejected AS overridden,
       count(*) AS report_rows,
       count(DISTINCT referral_id) AS referrals,
       count(*) / (SELECT count(*) FROM flagged) AS share
FROM flagged
GROUP BY 1, 2, 3
