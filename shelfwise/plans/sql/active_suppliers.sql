-- Active suppliers with contact details and lead time, by name.
SELECT id, name, contact_name, email, phone, city, state, lead_time_days
FROM supply_partners WHERE is_active ORDER BY lower(strip_accents(name)), id
