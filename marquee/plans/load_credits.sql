SELECT * FROM c_credits
