SELECT * EXCLUDE (has_ended) FROM {{numbered_messages}} WHERE NOT has_ended
