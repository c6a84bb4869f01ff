SELECT 'buyer' AS role, a.user_id, a.username, a.name, a.surname, a.email, a.contact_info_address,
       a.contact_info_phone_no, a.balance, a.is_blocked, NULL::VARCHAR AS tax_number,
       NULL::VARCHAR AS business_name, NULL::VARCHAR AS business_address, NULL::BOOLEAN AS is_verified,
       NULL::VARCHAR AS bio
FROM accounts a JOIN shoppers USING (user_id)
UNION ALL
SELECT 'seller', a.user_id, a.username, a.name, a.surname, a.email, a.contact_info_address,
       a.contact_info_phone_no, a.balance, a.is_blocked, s.tax_number, s.business_name,
       s.business_address, s.is_verified, s.bio
FROM accounts a JOIN shops s USING (user_id)
