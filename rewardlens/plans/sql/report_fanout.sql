SELECT referral_id,
       (SELECT count(*) FROM enriched e WHERE e.referral_id = r.referral_id) AS report_rows,
       count(*) AS referral_rows,
       max((SELECT count(*) FROM latest_logs g WHERE g.user_referral_id = r.referral_id)) AS log_matches,
       max((SELECT count(*) FROM members m WHERE m.user_id = r.referrer_id)) AS member_matches,
       max((SELECT count(*) FROM statuses s WHERE s.id = r.user_referral_status_id)) AS status_matches,
       max((SELECT count(*) FROM rewards w WHERE w.id = r.referral_reward_id)) AS reward_matches,
       max((SELECT count(*) FROM payments p WHERE p.transaction_id = r.transaction_id)) AS payment_matches
FROM referrals r
WHERE referral_id IN (SELECT referral_id FROM enriched GROUP BY ALL HAVING count(*) > 1)
GROUP BY referral_id
