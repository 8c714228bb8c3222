SELECT agent_id, agent_name,
       lower(trim(regexp_replace(agency, '\s+', ' ', 'g'))) AS agency_key,
       lower(trim(regexp_replace(status, '\s+', ' ', 'g'))) AS status_key,
       district_id, joined_at, phone IS NOT NULL AS phone_present
FROM agents
