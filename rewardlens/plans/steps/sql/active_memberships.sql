SELECT id, user_id, membership_expired_date, membership_expired_date > (FROM audit_day) AS membership_active
FROM members
