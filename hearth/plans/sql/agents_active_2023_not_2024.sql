WITH ids AS (
  SELECT agent_id FROM deals WHERE agent_id IS NOT NULL AND year(signed_at) = 2023
  EXCEPT
  SELECT agent_id FROM deals WHERE agent_id IS NOT NULL AND year(signed_at) = 2024
)
SELECT ids.agent_id,
       (SELECT count(*) FROM deals d WHERE d.agent_id = ids.agent_id AND year(d.signed_at) = 2023) AS n_deals_2023,
       EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = ids.agent_id) AS in_agents
FROM ids
