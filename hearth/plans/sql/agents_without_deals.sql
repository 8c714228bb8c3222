SELECT agent_id, agent_name, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status_key
FROM agents a
WHERE NOT EXISTS (SELECT 1 FROM deals d WHERE d.agent_id = a.agent_id)
