SELECT CASE WHEN COLUMNS(*) NOT IN ($null_tokens) THEN COLUMNS(*) END FROM rt_critic_reviews
