SELECT "cast", crew, id FROM raw_credits
