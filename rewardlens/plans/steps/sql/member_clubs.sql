SELECT id, user_id, homeclub FROM members
